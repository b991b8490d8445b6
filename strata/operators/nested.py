"""Nested data: expanding and flattening structs, exploding arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_struct(df: DataFrame, struct: str, keep: Sequence[str] = ()) -> DataFrame:
    """Turn every field of ``struct`` into a top-level column, after ``keep``."""
    return df.select(*keep, f"{struct}.*")


def flatten_struct(df: DataFrame, struct: str, fields: Mapping[str, str]) -> DataFrame:
    """Lift ``fields`` (field -> new name) out of ``struct`` and drop the struct.

    A NULL struct gives NULL fields.
    """
    lifted = [F.col(f"{struct}.{f}").alias(name) for f, name in fields.items()]
    return df.select(*[c for c in df.columns if c != struct], *lifted)


def explode_items(df: DataFrame, array: str, carry: Sequence[str],
                  fields: Mapping[str, str]) -> DataFrame:
    """One row per element of ``array`` with the ``carry`` columns of its parent.

    ``fields`` maps element fields to output names.  Empty and NULL arrays
    give no row (``explode``, not ``explode_outer``).
    """
    exploded = df.select(*carry, F.explode(array).alias("__item"))
    return exploded.select(*carry,
                           *[F.col(f"__item.{f}").alias(name) for f, name in fields.items()])
