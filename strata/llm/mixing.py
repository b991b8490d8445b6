"""Mixing a corpus to target weights of its domains.

A classifier learned from labelled documents tells how much of each text belongs to each
domain.  Projected gradient steps then fit one rate per document, never below a least
value, so that the expected tokens per domain, and per value of a column such as the source,
meet the targets.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_id import LanguageModel, ngram_buckets, train
from strata.llm.text import map_texts
from strata.session import stored

#: Targets are the domains' own shares to this power, which lifts the small ones.
SMOOTHING = 0.7
STEPS = 30
#: Steps end once every domain is this close to its target, relative to it.
TOLERANCE = 1e-4


def soft_shares(text: str, model: LanguageModel) -> np.ndarray:
    """Share of each domain in a text: line posteriors, weighted by the lines' length."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    if not lines:
        return np.full(len(model.languages), 1 / len(model.languages))
    bucket, start, end = ngram_buckets(lines)
    total = np.add.reduceat(model.log_probability[bucket], np.stack([start, end], 1).ravel()[:-1],
                            axis=0, dtype=float)[::2] + model.log_prior
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return (end - start) / (end - start).sum() @ (p / p.sum(axis=1, keepdims=True))


def memberships(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``value``, ``n_tokens`` (words) and ``shares`` (one per domain, sum 1) of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("value"),
             pa.array([len(text.split()) for text in texts], pa.int64()),
             pa.array([soft_shares(text, shared.value).tolist() for text in texts],
                      pa.list_(pa.float64()))], ["doc_id", "value", "n_tokens", "shares"])

    return map_texts(docs.select("doc_id", "text", "value"), run,
                     "doc_id long, value string, n_tokens long, shares array<double>")


def _rate(steps: list[tuple[np.ndarray, np.ndarray]], least: float) -> Column:
    """A document's rate after gradient ``steps``, each projected to at least ``least``.

    A step has one move per domain, and one per group of documents."""
    rate = F.lit(max(1.0, least))
    for domains, groups in steps:
        move = sum((F.col("shares")[k] * float(c) for k, c in enumerate(domains)), F.lit(0.0))
        if len(groups) > 1:
            move = move + F.get(F.lit(groups.tolist()), F.col("group"))
        rate = F.greatest(F.lit(least), rate - move)
    return rate


def expected_tokens(members: DataFrame, rate: Column, domains: int, groups: int) -> np.ndarray:
    """Tokens at ``rate`` of each group (row) in each domain (column)."""
    out = np.zeros((groups, domains))
    sums = [F.sum(F.col("n_tokens") * F.col("shares")[k] * rate) for k in range(domains)]
    for group, *values in members.groupBy("group").agg(*sums).collect():
        out[group] = [value or 0.0 for value in values]
    return out


def fit_rates(members: DataFrame, targets: np.ndarray, group_targets: np.ndarray,
              least: float = 0.0) -> Column:
    """Expression of each document's rate, so that rates x tokens x shares sum to ``targets``, and
    rates x tokens of each ``group`` to ``group_targets``.

    Minimises the squared gaps between expected and target tokens, each relative to the
    domain's or group's tokens; in that scale steps of length 1 converge, or of 1/2 where
    both kinds pull at a document.  The expression holds only small vectors per step, so
    nothing per document has to be kept between steps."""
    length = 1.0 if len(group_targets) == 1 else 0.5

    def expected(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        tokens = expected_tokens(members, rate, len(targets), len(group_targets))
        return tokens.sum(axis=0), tokens.sum(axis=1)

    own, steps = [np.maximum(tokens, 1.0) for tokens in expected(F.lit(1.0))], []
    for _ in range(STEPS):
        gaps = [tokens - aim for tokens, aim in zip(expected(_rate(steps, least)), (targets, group_targets))]
        if all(np.all(np.abs(gap) <= TOLERANCE * np.maximum(aim, 1.0))
               for gap, aim in zip(gaps, (targets, group_targets))):
            break
        steps.append((length * gaps[0] / own[0], length * gaps[1] / own[1]))
    return _rate(steps, least)


def _target_shares(own: np.ndarray, names: list, weights: Mapping | None) -> np.ndarray:
    share = (own**SMOOTHING if weights is None
             else np.array([float(weights.get(name, 0.0)) for name in names]))
    return share / share.sum() if share.sum() > 0 else np.full(len(own), 1 / len(own))


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float] | None = None,
        least: float = 0.0, column: str | None = None,
        column_weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Rates and whole copies that bring ``docs`` to the target weights of their domains.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``, the domain; ``weights`` gives each
    domain's share of tokens (missing ones: none), by default the smoothed present shares.
    With ``column``, such as the source, the tokens of each of its values meet targets at the same
    time: ``column_weights``, by default their smoothed present shares; null is a value too.
    With ``least`` 0 the total stays as it is; with ``least`` 1 no domain shrinks, so
    every document appears at least once.  Returns ``doc_id``, ``n_tokens``, ``shares``,
    ``rate`` and ``copies``: the rate, rounded up or down by a hash of the id so that
    copies meet the rate on average.  Without any labelled document and ``column`` all rates
    are 1."""
    model = train(labelled)
    if not model.languages:
        model = LanguageModel(["all"], np.zeros((len(model.log_probability), 1), np.float32),
                              np.zeros(1))
    value = F.lit(None).cast("string") if column is None else F.col(column).cast("string")
    members = memberships(docs.select("doc_id", "text", value.alias("value")), model)
    names = [None]
    if column is not None:
        names = sorted((r[0] for r in docs.select(value).distinct().collect()),
                       key=lambda name: (name is not None, name or "")) or [None]
    numbers = docs.sparkSession.createDataFrame(list(enumerate(names)), "group int, name string")
    members = members.join(F.broadcast(numbers), F.col("value").eqNullSafe(F.col("name"))).drop("value", "name")
    members = stored(members, "memberships")
    tokens = expected_tokens(members, F.lit(1.0), len(model.languages), len(names))
    own = [tokens.sum(axis=0), tokens.sum(axis=1)]
    shares = [_target_shares(own[0], model.languages, weights), _target_shares(own[1], names, column_weights)]
    total = tokens.sum()
    if least > 0:
        total = least * max(np.max(o[s > 0] / s[s > 0], initial=0.0) for o, s in zip(own, shares))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return (members.withColumn("rate", fit_rates(members, *(share * total for share in shares), least))
            .withColumn("copies", F.floor(F.col("rate") + chance)).drop("group"))


def run_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents to smoothed weights of their languages and of their sources."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix(docs, docs, column="source")
