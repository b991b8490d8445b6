"""Time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity end of open history versions.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
# High-water mark of an empty target.
EMPTY_MARK = dt.datetime(1900, 1, 1, 0, 0, 0)

# ISO local date-time with an optional fraction of up to six digits, no zone.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def empty_mark() -> Column:
    return F.lit(EMPTY_MARK).cast("timestamp")


def parse_iso_local(c: str | Column) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` text to a timestamp in the session
    zone (UTC in every job); anything else, including impossible dates, is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_LOCAL), F.try_to_timestamp(c))


def arrival_day(source_file: str | Column = "source_file") -> Column:
    """Arrival date of a feed row from its file name ``<entity>_<yyyymmdd>_<nnn>.csv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_to_date(F.regexp_extract(c, r"_([0-9]{8})_[0-9]+\.csv$", 1), "yyyyMMdd")


def audit_timestamp(at: dt.datetime | Column | None = None) -> Column:
    """The run's processing time: one value for the whole query.

    ``at`` fixes it (a replayed run, a test); the default is the query's
    ``current_timestamp()``, which Spark evaluates once per query.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at.cast("timestamp")
    return F.lit(at).cast("timestamp")
