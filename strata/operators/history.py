"""Type-2 history: every version of a key with its validity interval.

Intervals are ``[valid_from, valid_to)``; the open version ends at
9999-12-31 00:00:00.  A version changes only when the change time moves
strictly forward: equal or older times change nothing, even with new values,
and keys that vanish from the source stay open.

Two ways to build the same table:

* :func:`snapshot_initial` and :func:`snapshot_advance` take one run's
  current-state table, as a scheduled job does.
* :func:`replay_history` builds the history of many scheduled runs in one
  pass from the change log and each row's arrival day, for backfills.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import open_end
from strata.operators.dedup import latest_per_key

HISTORY_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")
ID_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scd_id(key: str, valid_from: str | Column = "valid_from") -> Column:
    """Lower-case hex MD5 of the key as decimal text, '|', and the validity start
    as ``yyyy-MM-dd HH:mm:ss`` (session zone, UTC in every job)."""
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(F.col(key).cast("string"), F.lit("|"),
                          F.date_format(vf, ID_TIME_FORMAT)))


def _with_version_columns(df: DataFrame, key: str, updated_at: str,
                          valid_to: Column) -> DataFrame:
    ts = F.col(updated_at)
    return df.select(*[F.col(c) for c in df.columns],
                     scd_id(key, ts).alias("scd_id"), ts.alias("scd_updated_at"),
                     ts.alias("valid_from"), valid_to.cast("timestamp").alias("valid_to"))


def _historisable(df: DataFrame, key: str, updated_at: str) -> DataFrame:
    return df.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())


def snapshot_initial(current: DataFrame, key: str, updated_at: str) -> DataFrame:
    """First run: each current row with a key and a time becomes an open version."""
    return _with_version_columns(_historisable(current, key, updated_at), key, updated_at,
                                 open_end())


def snapshot_advance(history: DataFrame, current: DataFrame, key: str,
                     updated_at: str) -> DataFrame:
    """Later runs: advance ``history`` by one run of the current-state table.

    A current row whose time is strictly after its key's open ``valid_from``
    closes that version at the new time and opens another; a new key opens a
    version; all other open versions and every closed version are kept.
    """
    is_open = F.col("valid_to") == open_end()
    return history.where(~is_open).unionByName(
        advance_open_versions(history.where(is_open), current, key, updated_at))


def advance_open_versions(open_versions: DataFrame, current: DataFrame, key: str,
                          updated_at: str) -> DataFrame:
    """The open versions after one run: still-open, newly closed and newly
    opened rows.  Closed versions never change, so a store can keep them
    append-only and rewrite only this part, whose size follows the number of
    keys rather than the length of the history.  One full outer join of the
    open versions with ``current`` (one row per key) decides every case.
    """
    end = open_end()
    hist_cols = open_versions.columns
    opened = open_versions.select(F.col(key).alias("__key"),
                                  F.struct(*hist_cols).alias("__h"))
    src = _historisable(current, key, updated_at)
    src = _with_version_columns(src, key, updated_at, end).select(
        F.col(key).alias("__key"), F.struct(*hist_cols).alias("__s"))
    j = opened.join(src, "__key", "full_outer")
    has_h, has_s = F.col("__h").isNotNull(), F.col("__s").isNotNull()
    changed = has_h & has_s & (F.col(f"__s.{updated_at}") > F.col("__h.valid_from"))
    closed_now = F.col("__h").withField("valid_to", F.col(f"__s.{updated_at}"))
    versions = F.array(
        F.when(has_h & ~changed, F.col("__h")),
        F.when(changed, closed_now),
        F.when(has_s & (~has_h | changed), F.col("__s")),
    )
    return j.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))


def opened_versions(changes: DataFrame, key: str, updated_at: str, day: str,
                    tie_break: Sequence[str] | None = None,
                    stamp: Callable[[Column], Column] | None = None,
                    stamp_column: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """The versions that one scheduled run per arrival day opens, without their validity.

    ``changes`` holds the rows each run could see, tagged with the arrival
    ``day`` that made them visible.  Before the run of day *d* the current
    table holds, per key, the newest row among rows visible by *d*.  That row
    differs from the previous run's only if the key's newest time moved
    forward on *d*, and then every row carrying the new time arrived on *d*.
    So a version opens on *d* exactly when the newest row of the key among
    day *d*'s rows is strictly newer than every row of earlier days.

    ``known`` (key, ``last``) gives the newest time of keys that runs before ``changes`` have
    historised.  ``stamp`` maps a day to the run's processing time, written to ``stamp_column``.
    """
    rows = _historisable(changes, key, updated_at)
    business = [c for c in changes.columns if c != day]
    if tie_break is None:
        tie_break = [c for c in business if c not in (key, updated_at)]
    daily = latest_per_key(rows, [key, day], updated_at, tie_break)
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(updated_at).over(earlier)
    if known is not None:
        daily = daily.join(known.select(key, F.col("last").alias("__last")), key, "left")
        before = F.greatest(before, "__last")
    opened = (daily.withColumn("__before", before)
              .where(F.col("__before").isNull() | (F.col(updated_at) > F.col("__before"))))
    if stamp is not None and stamp_column is not None:
        opened = opened.withColumn(stamp_column, stamp(F.col(day)))
    return opened.select(*business)


def with_validity(opened: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Versions with their interval: each ends where the key's next one begins."""
    by_time = Window.partitionBy(key).orderBy(updated_at)
    valid_to = F.coalesce(F.lead(updated_at).over(by_time), open_end())
    return _with_version_columns(opened, key, updated_at, valid_to)


def replay_history(changes: DataFrame, key: str, updated_at: str, day: str,
                   tie_break: Sequence[str] | None = None,
                   stamp: Callable[[Column], Column] | None = None,
                   stamp_column: str | None = None) -> DataFrame:
    """History after one scheduled run per arrival day, in one pass (see :func:`opened_versions`).

    Plan: newest row per (key, day) -- reduced before the shuffle, which also
    spreads a hot key over its days -- then two windows per key over at most
    one row per day: the running maximum of earlier days, and ``lead`` for
    ``valid_to``.
    """
    opened = opened_versions(changes, key, updated_at, day, tie_break, stamp, stamp_column)
    return with_validity(opened, key, updated_at)


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: ``valid_from <= instant < valid_to``."""
    return history.where((F.col("valid_from") <= instant) & (instant < F.col("valid_to")))


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions: ``valid_to`` is 9999-12-31."""
    return history.where(F.col("valid_to") == open_end())


def broken_intervals(history: DataFrame, key: str) -> DataFrame:
    """Per key, whether its versions break an interval rule.

    Sorted by ``valid_from``, exactly one version is open and it is the last;
    every other ``valid_to`` equals the next ``valid_from``; and each
    ``valid_from < valid_to``.  Returns ``key, bad`` with one row per key.
    """
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    end = open_end()
    nxt = F.lead("valid_from").over(w)
    flagged = history.select(
        F.col(key),
        (F.col("valid_to") == end).alias("__open"),
        nxt.isNull().alias("__last"),
        (~(F.col("valid_from") < F.col("valid_to"))
         | ((nxt.isNotNull()) & ~(F.col("valid_to") == nxt))
         | F.col("valid_from").isNull() | F.col("valid_to").isNull()).alias("__broken"),
    )
    return flagged.groupBy(key).agg(
        (F.bool_or("__broken")
         | (F.count_if("__open") != 1)
         | F.bool_or(F.col("__open") & ~F.col("__last"))).alias("bad"))
