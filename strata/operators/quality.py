"""Data-quality checks that return failing rows or counts, never raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in two or more rows:
    ``key_value`` (as text) and ``occurrences``.  Counting is a partial
    aggregation, so a hot value is summed map-side before the shuffle."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, for inspection."""
    return df.where(F.col(column).isNull())


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row ``null_rows``: how many rows have a NULL ``column`` (0 included)."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows"))
