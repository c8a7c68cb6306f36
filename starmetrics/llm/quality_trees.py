"""Quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms: each statistic is cut into at most ``BINS`` ranges once, and every
split is chosen from sums over those ranges. All trees have the same depth and are stored as three
arrays, so a batch of documents walks through all of them at once.

A null or empty text has statistics of zero and gets a score like any other.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column
from starmetrics.llm.labelled import held_out, training_sample

BINS = 64
#: Labelled documents of either class that a model is trained on at most.
PER_CLASS = 5_000
#: Byte classes counted in a text: capitals, small letters, digits, space, marks, symbols, others.
CLASSES = np.full(256, 6)
for _kind, _characters in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\n", b".,;:'\"-()?", b"#*$%&|<>!=_{}[]\\/^~@+")
):
    CLASSES[list(_characters)] = _kind


def statistics(text: str | None) -> list[float]:
    """Sizes, shares of character classes, and how often words and lines repeat."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(CLASSES[data], minlength=7) / max(1, len(data))
    words, lines = text.split(), [line for line in text.split("\n") if line]
    counts = Counter(words)
    n, pairs = max(1, len(words)), max(1, len(words) - 1)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        np.log1p(len(lines)),
        (len(text) - len(words)) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(set(zip(words, words[1:]))) / pairs,
        len(set(lines)) / max(1, len(lines)),
        max(map(len, counts), default=0),
        *shares,
    ]


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one per row; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees, inner = self.features.shape
        each, node = np.arange(trees), np.zeros((len(rows), trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            above = np.take_along_axis(rows, self.features[each, node], 1) > self.cuts[each, node]
            node = 2 * node + 1 + above
        return 1 / (1 + np.exp(-self.base - self.leaves[each, node - inner].sum(1)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15) -> Trees:
    """Boosted trees for the logistic loss; without examples of both labels, a constant model."""
    known = len(labels)
    prior = (labels.sum() + 1) / (known + 2)
    base = float(np.log(prior / (1 - prior)))
    inner, width = 2**depth - 1, rows.shape[1]
    features = np.zeros((trees, inner), np.int64)
    cuts, leaves = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if known == 0 or labels.min() == labels.max():
        return Trees(features, cuts, leaves, base)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)], 1)
    places = binned + BINS * np.arange(width)
    logits = np.full(known, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-logits))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(known, np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            at = (((node - first) * width * BINS)[:, None] + places).ravel()
            total = lambda x: np.bincount(at, np.repeat(x, width), size * width * BINS).reshape(size, width, BINS).cumsum(2)
            g, h = total(slope), total(curve)
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + 1)
            gain[:, :, -1] = 0
            gain[(h < 1) | (rest_h < 1)] = 0
            best = gain.reshape(size, -1).argmax(1)
            split = gain.reshape(size, -1).max(1) > 1e-9
            nodes, feature, bin_ = first + np.arange(size), best // BINS, best % BINS
            features[tree, nodes] = feature
            cuts[tree, nodes[split]] = edges[feature[split], bin_[split]]
            node = 2 * node + 1 + (rows[np.arange(known), features[tree, node]] > cuts[tree, node])
        leaf = node - inner
        sums = [np.bincount(leaf, x, inner + 1) for x in (slope, curve)]
        leaves[tree] = rate * sums[0] / (sums[1] + 1)
        logits += leaves[tree, leaf]
    return Trees(features, cuts, leaves, base)


def with_statistics(texts: DataFrame, text: str = "text", new: str = "statistics") -> DataFrame:
    return map_column(texts, text, f"`{new}` array<double>", lambda: lambda rows: [[statistics(x) for x in rows.to_pylist()]])


def fit(sample: DataFrame) -> Trees:
    """A model from the columns ``text`` and ``label`` of a bounded sample."""
    rows = with_statistics(sample.select("text", "label")).drop("text").toPandas()
    width = len(statistics(""))
    return train(np.array(rows["statistics"].tolist(), float).reshape(-1, width), rows["label"].to_numpy(float))


def score(texts: DataFrame, model: Trees, text: str = "text", new: str = "score") -> DataFrame:
    """``texts`` with the probability that each whole text is of good quality."""
    run = lambda rows: [model.score(np.array([statistics(x) for x in rows.to_pylist()]))]
    return map_column(texts, text, f"`{new}` double", lambda: run)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit(training_sample(documents, labels, "quality", PER_CLASS))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
