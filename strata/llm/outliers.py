"""Quality rules: texts whose statistics lie far from those of their language and source.

Fixed rules reject texts that are too short or mostly repetition.  The others are
compared with their group's centre and covariance, estimated by minimum covariance
determinant: each step refits both to the share of rows that lie closest, so junk does
not widen the estimate it is judged by.  Groups too small for an estimate of their own are
judged by that of their language, or of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.statistics import document_counts
from strata.session import stored

#: Parts of a statistic vector: square roots of shares, and the log of the word length.
#: Each with the standard deviation below which differences do not matter.
PARTS = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.15, "repeat_words": 0.15,
         "upper": 0.05}
#: Share of a group's rows that each step fits centre and covariance to.
CORE_SHARE = 0.75
#: Squared Mahalanobis distance above which a text is rejected; normal data exceed it
#: about once in ten million rows.
CUT = 40.0
MIN_WORDS = 50
#: Fewer rows than five per part give no estimate in which junk would stand out.
MIN_ROWS = 5 * len(PARTS)
ALL = "all"
STEPS = 3


def _part_columns() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words).alias("word_length"),
            F.sqrt(F.col("n_symbols") / chars).alias("symbols"),
            F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_lines"),
            F.sqrt(F.col("n_repeat_words") / words).alias("repeat_words"),
            F.sqrt(F.col("n_upper") / chars).alias("upper")]


def base_failed() -> Column:
    """Fewer than MIN_WORDS words, or over half of the words in repeated 3-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _distance(size: int) -> Column:
    """Squared length of the row's parts after centring and whitening by ``fit``."""
    x = list(PARTS)
    rows = [sum((F.col("whiten")[i * size + j] * (F.col(x[j]) - F.col("centre")[j])
                 for j in range(size)), F.lit(0.0)) for i in range(size)]
    return sum((r * r for r in rows), F.lit(0.0))


def _fits(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and whitening matrix of each group from its count, sums and sums of products."""
    floor, size = np.array(list(PARTS.values())), len(PARTS)
    for frame in groups:
        centres, matrices = [], []
        for n, total, product in zip(frame["n"], frame["total"], frame["product"]):
            mean = np.asarray(total) / n
            cov = np.asarray(product).reshape(size, size) / n - np.outer(mean, mean)
            # The closest 75 % of normal rows show about 1 / 1.6 of the variance of all.
            cov = 1.6 * (cov + cov.T) / 2 + np.diag(floor**2)
            centres.append(mean)
            matrices.append(np.linalg.inv(np.linalg.cholesky(cov)).ravel())
        yield pd.DataFrame({"stratum": frame["stratum"], "centre": centres, "whiten": matrices})


def fit_groups(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Robust centre and whitening matrix of every ``stratum`` of ``vectors``.

    Starts from medians; a stratum of equal or few rows gets the floor's covariance."""
    size, x = len(PARTS), list(PARTS)
    start = [F.array(*(F.percentile_approx(c, 0.5, 1000) for c in x)).alias("centre"),
             F.array(*(F.lit(float(i == j) / list(PARTS.values())[i])
                       for i in range(size) for j in range(size))).alias("whiten")]
    fits = stored(vectors.groupBy("stratum").agg(*start), "group_fits")
    for _ in range(steps):
        near = vectors.join(fits, "stratum").withColumn("distance", _distance(size))
        cuts = near.groupBy("stratum").agg(
            F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        core = near.join(cuts, "stratum").where("distance <= cut")
        sums = core.groupBy("stratum").agg(
            F.count("*").alias("n"), F.array(*(F.sum(c) for c in x)).alias("total"),
            F.array(*(F.sum(F.col(a) * F.col(b)) for a in x for b in x)).alias("product"))
        fits = stored(sums.mapInPandas(
            _fits, "stratum string, centre array<double>, whiten array<double>"), "group_fits")
    return fits


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distance and verdict of every document (doc_id, text, lang, source).

    A null language or source forms a stratum of its own.  Null and empty texts
    have no words and fail the fixed rules.  ``judged_by`` names the estimate used: the
    stratum's, or with fewer than MIN_ROWS rows its language's, then that of all documents."""
    stratum = F.to_json(F.struct("lang", "source")).alias("stratum")
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang"))).alias("language")
    counts = stored(document_counts(docs, ["doc_id", "lang", "source"]).select(
        "*", stratum, language, *_part_columns(), base_failed().alias("base_failed")), "document_counts")
    passed = counts.where("not base_failed")
    sizes = passed.groupBy("stratum", "language").agg(F.count("*").alias("n"))
    languages = sizes.groupBy("language").agg(F.sum("n").alias("language_n"))
    judges = stored(sizes.join(languages, "language").select("stratum", F.when(
        F.col("n") >= MIN_ROWS, F.col("stratum")).when(F.col("language_n") >= MIN_ROWS, F.col("language"))
        .otherwise(ALL).alias("judged_by")), "judges")
    vectors = (passed.select(*PARTS, F.explode(F.array("stratum", "language", F.lit(ALL))).alias("stratum"))
               .join(F.broadcast(judges.select(F.col("judged_by").alias("stratum"))), "stratum", "left_semi"))
    fits = fit_groups(vectors).withColumnRenamed("stratum", "judged_by")
    distance = F.coalesce(_distance(len(PARTS)), F.lit(0.0))
    return (counts.join(judges, "stratum", "left").join(fits, "judged_by", "left").withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUT)))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all documents."""
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")
