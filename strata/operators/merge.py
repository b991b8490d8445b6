"""Keyed merges and high-water-mark loads, as pure ``(target, source) -> DataFrame``
functions.  A writer stores the result as the next state of the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import empty_mark


def _key_match(n: int) -> Column:
    cond = None
    for i in range(n):
        c = F.col(f"__tgt_key{i}") == F.col(f"__src_key{i}")  # a NULL key never matches
        cond = c if cond is None else cond & c
    return cond


def upsert_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str],
                    cdc: str) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; replace whole rows only when newer.

    * A matched target row is replaced by the source row when
      ``source.cdc >= target.cdc``; a NULL time on either side keeps the target.
    * Unmatched source rows are inserted; nothing is deleted.
    * A NULL key never matches, so NULL-key source rows are inserted again on
      every merge.

    ``source`` must hold at most one row per non-null key (see
    :func:`strata.operators.dedup.latest_per_key`).  One full outer join reads each side once.
    """
    cols = target.columns
    src = source.select(
        *[F.col(k).alias(f"__src_key{i}") for i, k in enumerate(keys)],
        F.struct(*cols).alias("__src"))
    tgt = target.select(*[F.col(k).alias(f"__tgt_key{i}") for i, k in enumerate(keys)],
                        F.struct(*cols).alias("__tgt"))
    newer = F.coalesce(F.col(f"__src.{cdc}") >= F.col(f"__tgt.{cdc}"), F.lit(False))
    row = F.when(F.col("__tgt").isNull() | newer, F.col("__src")).otherwise(F.col("__tgt"))
    return (tgt.join(src, _key_match(len(keys)), "full_outer").select(row.alias("__row"))
            .select(*[F.col(f"__row.{c}").alias(c) for c in cols]))


def upsert_runs_if_newer(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                         cdc: str, run: str) -> DataFrame:
    """Merge the rows of several runs at once, as :func:`upsert_if_newer` would run after run.

    ``changes`` holds at most one row per ``run`` and non-null key.  A key's first row, the stored one if
    there is any, stays for good if it has no time; otherwise the newest row wins, and of equally new ones
    the last run's.  One shuffle by key serves both windows.
    """
    cols = [c for c in changes.columns if c != run]
    rows = changes.select(*cols, F.col(run).alias("__run"))
    if target is not None:  # stored rows come before every run
        rows = target.select(*cols, F.lit(None).cast("long").alias("__run")).unionByName(rows)
    null_key = F.lit(False)
    for key in keys:
        null_key = null_key | F.col(key).isNull()
    in_order = Window.partitionBy(*keys).orderBy(F.col("__run").asc_nulls_first())
    newest = Window.partitionBy(*keys).orderBy(F.col(cdc).desc_nulls_last(), F.col("__run").desc_nulls_last())
    merged = (rows.where(~null_key)
              .withColumn("__place", F.row_number().over(in_order))
              .withColumn("__fixed", F.first(cdc).over(in_order).isNull())
              .where(~F.col("__fixed") | (F.col("__place") == 1))
              .withColumn("__rank", F.row_number().over(newest)).where(F.col("__rank") == 1))
    return merged.select(*cols).unionByName(rows.where(null_key).select(*cols))


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows unconditionally and insert the rest.

    NULL keys never match, so NULL-key rows of both sides are kept.
    ``source`` must hold at most one row per non-null key.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def high_water_mark(target: DataFrame, cdc: str) -> DataFrame:
    """One row ``mark``: the newest ``cdc`` of the target, 1900-01-01 when there is none."""
    return target.agg(F.coalesce(F.max(cdc), empty_mark()).alias("mark"))


def after_high_water(source: DataFrame, target: DataFrame | None, cdc: str) -> DataFrame:
    """Source rows strictly newer than the target's newest ``cdc``.

    On the first run (``target is None``) every row passes, NULL times
    included.  Later, the mark is global and strict: rows at or before it, and
    rows with NULL time, are dropped even for keys the target has never seen.
    The mark is a scalar subquery, so the bound reaches the Parquet scan of
    the source as a pushed filter and nothing is collected to the driver.
    """
    if target is None:
        return source
    mark = high_water_mark(target, cdc).scalar()
    return source.where(F.col(cdc) > mark)
