"""SentencePiece encoding and decoding with a table of distinct marked words.

In most piece vocabularies a white-space marker only ever starts a piece, so no piece crosses from
one word into the next. A text's ids are then the ids of its marked words, one after the other.
Corpora repeat their words, so every worker keeps a table of the distinct words it has met, has the
library segment each of them once, and joins the ids back by position.

Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Distinct words that a worker remembers; a full table is emptied and filled anew.
TABLE_WORDS = 200_000
_CHUNKS = re.compile(r"\n[^ \n]*| +[^ \n]*")


def model_bytes(folder: str | None = None) -> bytes:
    """The stored model (about half a megabyte), by default from the folder ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


def marked_words(text: str) -> list[str]:
    """The parts of a text that no piece crosses.

    A part stands for itself behind one marker, except that a part starting with a line break has
    no marker. Joined by spaces, with the space before each line break taken out, parts give the
    text back.
    """
    text = text.replace(MARK, " ")
    if "  " in text or text[:1] == " ":
        return [x if x[0] == "\n" else x[1:] for x in _CHUNKS.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


class Numbering(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordTable:
    """Ids of the distinct marked words met so far."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in vocabulary):
            raise ValueError("pieces of this model cross white space")
        if self.pieces.decode(self.pieces.encode(probe := " ﬁ  x ")) != probe:
            raise ValueError("this model rewrites texts before it splits them")
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def segment_new(self) -> None:
        """Segments the words numbered since the last call."""
        words = list(islice(self.numbers, len(self.lengths), None))
        mark = [self.pieces.piece_to_id(MARK)]
        made = [
            ids[1:] if word[:1] == "\n" else ids or mark
            for word, ids in zip(words, self.pieces.encode(words, num_threads=1), strict=True)
        ]
        lengths = np.fromiter(map(len, made), np.int64, len(made))
        ids = np.fromiter(chain.from_iterable(made), np.int32, int(lengths.sum()))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.numbers) > TABLE_WORDS:
            self.clear()
        words = [marked_words(text) if text else [] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        look_up = map(self.numbers.__getitem__, chain.from_iterable(words))
        numbers = np.fromiter(look_up, np.int64, int(counts.sum()))
        self.segment_new()
        ids, ends = gather(self.ids, self.lengths, numbers)
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *counts])]
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))


def gather(items: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``rows`` of ``items`` one after the other, and where each ends.

    ``items`` holds runs of the given ``lengths`` back to back.
    """
    starts = np.cumsum(lengths) - lengths
    taken = lengths[rows]
    ends = np.cumsum(taken)
    places = np.repeat(starts[rows] - (ends - taken), taken)
    places += np.arange(len(places))
    return items[places], ends


@lru_cache(maxsize=1)
def word_table(model: bytes) -> WordTable:
    """The table of this Python worker, which later tasks go on with."""
    return WordTable(model)


def piece_texts(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id adds to a decoded text."""

    def text(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        if pieces.is_control(i):
            return b""
        return " ⁇ ".encode() if pieces.is_unknown(i) else piece.replace(MARK, " ").encode()

    return [text(i) for i in range(pieces.get_piece_size())]


def decoder(model: bytes) -> Callable[[pa.ListArray], list[str]]:
    """A function that gives the text of each row of ids."""
    texts = piece_texts(sentencepiece.SentencePieceProcessor(model_proto=model))
    flat = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))

    def run(rows: pa.ListArray) -> list[str]:
        counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        made, ends = gather(flat, lengths, rows.flatten().to_numpy())
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *counts])].tolist()
        data = made.tobytes()
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in pairwise(cuts)]

    return run


def encode(texts: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``texts`` with the ids of each text in a new column, as the library encodes it whole."""

    def start():
        table = word_table(model)
        return lambda values: [table.encode(values.to_pylist())]

    return map_column(texts, text, f"`{ids}` array<int>", start)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's ids in a new column; null ids give an empty text."""

    def start():
        back = decoder(model)
        return lambda rows: [back(rows)]

    return map_column(encoded, ids, f"`{text}` string", start)


def encode_and_decode(texts: DataFrame, model: bytes, text: str = "text", decoded: str = "decoded") -> DataFrame:
    """``texts`` with ``ids`` and the text that these decode to, in one pass of one Python worker."""

    def start():
        table, back = word_table(model), decoder(model)

        def run(values):
            ids = table.encode(values.to_pylist())
            return [ids, back(ids)]

        return run

    return map_column(texts, text, f"ids array<int>, `{decoded}` string", start)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text they decode to."""
    model = model_bytes()
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(documents, model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
