"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of ``WINDOW`` words that overlap by half. Each word enters as two vectors:
one for the word itself (hashed, in lower case, without marks around it) and one averaged over its
groups of three characters, so that spellings never seen in training still resemble known ones. Two
gated recurrent layers read the window forwards and backwards, attention weighs their states, and a
document scores as its most toxic window.

Training uses numpy alone, on a bounded number of windows from labelled documents. A label says that
some part of a document is toxic, not which, so after a first pass over all windows only the highest
scoring window of a toxic document counts as an example of label 1.

A null or empty text is one window without words and gets a score like any other.
"""

from __future__ import annotations

from itertools import chain, islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column
from starmetrics.llm.labelled import held_out, training_sample
from starmetrics.llm.pieces import Numbering

WINDOW, STRIDE = 32, 16
WORD_ROWS, CHAR_ROWS = 8192, 4096
SIZE, HIDDEN = 12, 8
MARKS = ".,;:!?'\"()[]{}#*$%&|<>-_"
#: Labelled documents of either class, and windows of each, that the network is trained on at most.
PER_CLASS, PER_DOCUMENT = 1_500, 12
#: Distinct words whose inputs a worker remembers, and windows it scores at once.
TABLE_WORDS, BATCH = 100_000, 2_048

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 7) -> Weights:
    draw = np.random.default_rng(seed)
    shapes = {
        "word": (WORD_ROWS, SIZE),
        "char": (CHAR_ROWS, SIZE),
        "input": (2 * SIZE, 6 * HIDDEN),
        "gates": (2, HIDDEN, 3 * HIDDEN),
        "attention": (2 * HIDDEN,),
        "output": (2 * HIDDEN,),
        "constants": (6 * HIDDEN + 1,),
    }
    return {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def row_sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` by row number."""
    return np.stack([np.bincount(rows, column, count) for column in values.T], 1).astype(np.float32)


class Words:
    """Hashed word and character rows of distinct words."""

    def __init__(self, words: list[str]):
        bare = [word.lower().strip(MARKS) or word for word in words]
        self.word = np.fromiter((crc32(word.encode()) % WORD_ROWS for word in bare), np.int64, len(words))
        coded = [f"^{word}$.".encode() for word in bare]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        data = np.frombuffer(b"".join(coded) + b"..", np.uint8).astype(np.int64)
        self.char = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 2654435761 % 2**32 % CHAR_ROWS
        self.starts, self.lengths = np.cumsum(lengths) - lengths, lengths[:, None].astype(np.float32)

    def vectors(self, weights: Weights) -> np.ndarray:
        if not len(self.word):
            return np.zeros((0, 2 * SIZE), np.float32)
        chars = np.add.reduceat(weights["char"][self.char], self.starts) / self.lengths
        return np.hstack([weights["word"][self.word], chars])

    def gradients(self, vectors: np.ndarray) -> Weights:
        """What a gradient of the vectors means for the two tables."""
        spread = np.repeat(vectors[:, SIZE:] / self.lengths, self.lengths[:, 0].astype(int), axis=0)
        return {
            "word": row_sums(self.word, vectors[:, :SIZE], WORD_ROWS),
            "char": row_sums(self.char, spread, CHAR_ROWS),
        }


def read(weights: Weights, inputs: np.ndarray, real: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Logit of each window; ``inputs`` holds its words' projections, ``real`` marks padding false.

    ``trace`` collects what the backward pass needs.
    """
    count, length, _ = inputs.shape
    both = inputs.reshape(count, length, 2, 3 * HIDDEN).transpose(1, 2, 0, 3)
    state = np.zeros((2, count, HIDDEN), np.float32)
    states = np.empty((length, 2, count, HIDDEN), np.float32)
    for step in range(length):
        x = np.stack([both[step, 0], both[length - 1 - step, 1]])
        own = state @ weights["gates"]
        keep, reset = np.split(sigmoid(x[..., : 2 * HIDDEN] + own[..., : 2 * HIDDEN]), 2, -1)
        fresh = np.tanh(x[..., 2 * HIDDEN :] + reset * own[..., 2 * HIDDEN :])
        if trace is not None:
            trace.append((state, keep, reset, fresh, own[..., 2 * HIDDEN :]))
        state = fresh + keep * (state - fresh)
        states[step] = state
    seen = np.concatenate([states[:, 0], states[::-1, 1]], -1)
    wanted = np.where(real.T, seen @ weights["attention"], -30)
    share = np.exp(wanted - wanted.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tb,tbh->bh", share, seen)
    if trace is not None:
        trace.append((seen, share, pooled))
    return pooled @ weights["output"] + weights["constants"][-1]


def learn_back(weights: Weights, trace: list, slope: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the weights and of the inputs, from that of each window's logit."""
    seen, share, pooled = trace.pop()
    made = {"output": slope @ pooled, "gates": np.zeros_like(weights["gates"])}
    from_pool = slope[:, None] * weights["output"]
    by_share = np.einsum("bh,tbh->tb", from_pool, seen)
    wanted = share * (by_share - (share * by_share).sum(0))
    made["attention"] = np.einsum("tb,tbh->h", wanted, seen)
    d_seen = share[..., None] * from_pool + wanted[..., None] * weights["attention"]
    length, count, _ = seen.shape
    d_both = np.zeros((length, 2, count, 3 * HIDDEN), np.float32)
    d_state = np.zeros((2, count, HIDDEN), np.float32)
    for step in reversed(range(length)):
        state, keep, reset, fresh, own = trace.pop()
        d_state = d_state + np.stack([d_seen[step, :, :HIDDEN], d_seen[length - 1 - step, :, HIDDEN:]])
        d_fresh = d_state * (1 - keep) * (1 - fresh**2)
        d_keep = d_state * (state - fresh) * keep * (1 - keep)
        d_reset = d_fresh * own * reset * (1 - reset)
        d_own = np.concatenate([d_keep, d_reset, d_fresh * reset], -1)
        made["gates"] += state.transpose(0, 2, 1) @ d_own
        d_x = np.concatenate([d_keep, d_reset, d_fresh], -1)
        d_both[step, 0], d_both[length - 1 - step, 1] = d_x
        d_state = d_state * keep + d_own @ weights["gates"].transpose(0, 2, 1)
    d_inputs = d_both.transpose(2, 0, 1, 3).reshape(count, length, 6 * HIDDEN)
    made["constants"] = np.append(d_inputs.sum((0, 1)), slope.sum())
    return made, d_inputs


def windows(words: int) -> range | list[int]:
    """Where the windows over a text of so many words start; the last one ends with the text."""
    last = max(0, words - WINDOW)
    return [*range(0, last, STRIDE), last]


def train(examples: pd.DataFrame, passes: int = 8, least_steps: int = 400, rate: float = 0.01) -> Weights:
    """Weights from labelled windows: columns ``windows`` (lists of texts) and ``label``.

    Few examples are gone through more often, until ``least_steps`` are made.
    """
    weights = new_weights()
    texts = list(chain.from_iterable(examples["windows"]))
    if not texts:
        return weights
    owner = np.repeat(np.arange(len(examples)), examples["windows"].map(len))
    labels = examples["label"].to_numpy(np.float32)
    numbers, split = Numbering(), [text.split()[:WINDOW] for text in texts]
    table = np.zeros((len(texts), WINDOW), np.int64)
    real = np.arange(WINDOW) < np.fromiter(map(len, split), int)[:, None]
    table[real] = [numbers[word] for words in split for word in words]
    names = np.array([*numbers, ""], object)
    draw = np.random.default_rng(11)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    toxic, steps = labels[owner] == 1, 0
    for turn in range(max(passes, least_steps * 256 // len(texts))):
        chosen = np.arange(len(texts))
        if turn > 1:
            scores = score_windows(weights, Words(list(names)).vectors(weights), table, real)
            order = np.lexsort([-scores, owner])
            first = np.r_[True, owner[order][1:] != owner[order][:-1]]
            chosen = np.concatenate([order[first], chosen[~toxic]])
        balance = np.where(toxic[chosen], 0.5 / max(1, toxic[chosen].sum()), 0.5 / max(1, (~toxic[chosen]).sum()))
        balance *= len(chosen)
        for rows in np.array_split(draw.permutation(len(chosen)), -(-len(chosen) // 256)):
            at, steps = chosen[rows], steps + 1
            used, places = np.unique(table[at], return_inverse=True)
            words = Words(list(names[used]))
            vectors = words.vectors(weights)
            inputs = (vectors @ weights["input"] + weights["constants"][:-1])[places.reshape(len(at), WINDOW)]
            trace: list = []
            chance = sigmoid(read(weights, inputs, real[at], trace))
            slope = ((chance - toxic[at]) * balance[rows] / len(at)).astype(np.float32)
            slopes, d_inputs = learn_back(weights, trace, slope)
            by_word = row_sums(places.ravel(), d_inputs.reshape(-1, 6 * HIDDEN), len(used))
            slopes["input"] = vectors.T @ by_word
            slopes |= words.gradients(by_word @ weights["input"].T)
            for name, (mean, square) in moments.items():
                g = slopes[name] + 1e-5 * weights[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                weights[name] -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-6)
    return weights


def score_windows(weights: Weights, vectors: np.ndarray, table: np.ndarray, real: np.ndarray) -> np.ndarray:
    projected = vectors @ weights["input"] + weights["constants"][:-1]
    parts = range(0, len(table), BATCH)
    return np.concatenate([read(weights, projected[table[i : i + BATCH]], real[i : i + BATCH]) for i in parts])


class Scorer:
    """Scores whole texts and remembers the inputs of the words it has met."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.vectors = np.zeros((0, 2 * SIZE), np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        if len(self.numbers) > TABLE_WORDS:
            self.clear()
        words = [(text or "").split() or [""] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        new = Words(list(islice(self.numbers, len(self.vectors), None))).vectors(self.weights)
        self.vectors = np.concatenate([self.vectors, new])
        first = np.cumsum(counts) - counts
        starts = [windows(count) for count in counts.tolist()]
        sizes = np.fromiter(map(len, starts), np.int64, len(starts))
        inside = np.fromiter(chain.from_iterable(starts), np.int64, sizes.sum())[:, None] + np.arange(WINDOW)
        real = inside < np.repeat(counts, sizes)[:, None]
        table = found[np.where(real, inside + np.repeat(first, sizes)[:, None], 0)]
        logits = score_windows(self.weights, self.vectors, table, real)
        return sigmoid(np.maximum.reduceat(logits, np.cumsum(sizes) - sizes)).astype(float)


def fit(sample: DataFrame) -> Weights:
    """Weights from the columns ``text`` and ``label`` of a bounded sample of documents."""

    def cut(text: str | None) -> list[str]:
        words = (text or "").split()
        starts = range(0, max(1, len(words)), WINDOW)
        step = -(-len(starts) // PER_DOCUMENT)
        return [" ".join(words[i : i + WINDOW])[:1000] for i in starts[::step]]

    run = lambda rows: [[cut(text) for text in rows.to_pylist()]]
    return train(map_column(sample.select("label", "text"), "text", "windows array<string>", lambda: run).drop("text").toPandas())


def score(texts: DataFrame, weights: Weights, text: str = "text", new: str = "score") -> DataFrame:
    """``texts`` with the probability that some part of each whole text is toxic."""

    def start():
        scorer = Scorer(weights)
        return lambda rows: [scorer.score(rows.to_pylist())]

    return map_column(texts, text, f"`{new}` double", start)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    weights = fit(training_sample(documents, labels, "toxic", PER_CLASS))
    return score(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
