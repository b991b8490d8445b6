"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id connected to it, for every id of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``; loops and repeats are allowed.  Each round
    ties the neighbours of every id to the smallest of them, first the larger, then the
    smaller ones, until the edges form stars.  Rounds are written to the shared folder."""

    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        tied = pairs.join(least, "u")
        tied = (tied.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")) if larger else
                tied.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b")))
        return tied.where("a != b").distinct()

    def digest(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "components")
    state, before = digest(stars), None
    while state != before:
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            stars.select(F.col("b").alias("u"), F.col("a").alias("v")))
        larger = hung(both, True)
        stars = stored(hung(larger.select(F.col("a").alias("u"), F.col("b").alias("v")), False),
                       "components")
        state, before = digest(stars), state
    roots = stars.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
