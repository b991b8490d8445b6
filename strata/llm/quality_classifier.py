"""Document quality: gradient-boosted trees over document statistics.

The trees are grown on histograms of a bounded sample of labelled documents and
kept as flat arrays, so a batch of documents walks all of them in a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.statistics import COUNTS, document_counts, text_counts
from strata.llm.text import bounded_sample, fold, map_texts

#: Labelled documents the trees are fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: Documents scoring at least this are predicted to be good.
THRESHOLD = 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth; node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray    # trees x inner nodes; larger values go right
    leaf: np.ndarray     # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and averages from rows of COUNTS, independent of a text's length."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    lines = np.maximum(c["n_lines"], 1)
    letters = np.maximum(c["n_upper"] + c["n_lower"], 1)
    return np.stack([np.log1p(c["n_words"]), chars / words, c["n_symbols"] / chars,
                     c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
                     c["n_distinct_words"] / words, c["n_upper"] / letters,
                     c["n_digits"] / chars, c["n_other"] / chars, words / lines], axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, smoothing: float = 1.0) -> BoostedTrees:
    """Boost ``trees`` trees on logistic loss; with no rows or one label, a constant score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    split, leaf = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(feature[:0], split[:0], leaf[:0], base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for k in range(inner):
            at = np.flatnonzero(node == k)
            best = 1e-6
            for f, e in enumerate(edges):
                g = np.cumsum(np.bincount(binned[at, f], gradient[at], len(e) + 1))
                h = np.cumsum(np.bincount(binned[at, f], weight[at], len(e) + 1))
                gain = (g[:-1]**2 / (h[:-1] + smoothing)
                        + (g[-1] - g[:-1])**2 / (h[-1] - h[:-1] + smoothing)
                        - g[-1]**2 / (h[-1] + smoothing))
                if len(gain) and gain.max() > best:
                    best, feature[t, k], split[t, k] = gain.max(), f, e[gain.argmax()]
            node[at] = 2 * k + 1 + (x[at, feature[t, k]] > split[t, k])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (h + smoothing)
        total += leaf[t][node - inner]
    return BoostedTrees(feature, split, leaf, base)


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Fit trees to ``labels`` (doc_id, quality); rows with a null label are left out."""
    sample = bounded_sample(labels.where("doc_id is not null and quality is not null")
                            .select("doc_id", F.col("quality").alias("_quality")), "doc_id", size)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = document_counts(chosen, ["doc_id", "_quality"]).toPandas().sort_values("doc_id")
    return fit_trees(features(rows[list(COUNTS)].to_numpy()), rows["_quality"].to_numpy(float))


def _scores(batch: pa.RecordBatch, trees: BoostedTrees) -> np.ndarray:
    counts = [text_counts(text) for text in batch.column("text").to_pylist()]
    return trees.score(features(np.array(counts, np.int64).reshape(-1, len(COUNTS))))


def score_documents(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document.

    Null and empty texts are scored as texts without words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(_scores(batch, trees))],
            ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, score double")


def keep_good(docs: DataFrame, trees: BoostedTrees, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_scores(batch, trees) >= threshold))

    return map_texts(docs, run, docs.schema)


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with trees that saw only the labels outside fold 0."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(fold() != 0)
    return (score_documents(docs, train(docs, labels))
            .select("doc_id", (fold() == 0).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
