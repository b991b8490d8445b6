"""Newest row per key.

Both operators keep the ``row_number() ... = 1`` shape, which Spark plans as a
``WindowGroupLimit`` on each map partition before the shuffle and again after
it, so a hot key is cut to one row per partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str],
              tie_break: Sequence[str] | None) -> list[Column]:
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    if tie_break is None:
        taken = set(keys) | set(order_cols)
        tie_break = [c for c in df.columns if c not in taken]
    return [F.col(c).desc_nulls_last() for c in [*order_cols, *tie_break]]


def recency_rank(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str],
                 tie_break: Sequence[str] | None = None, name: str = "version_rank",
                 skew_safe: bool = False) -> DataFrame:
    """Number each key's rows 1, 2, ... from newest to oldest.

    Rows are ordered by ``order_by`` descending, then by ``tie_break``
    (default: every other column in table order) descending; NULL sorts last
    (lowest).  NULL keys form one group.  With ``skew_safe`` the rows
    of one key may be spread over several tasks (see :func:`strata.operators.ranking.rank_within_groups`).
    """
    ordering = _ordering(df, keys, order_by, tie_break)
    if skew_safe:
        from strata.operators.ranking import rank_within_groups

        return rank_within_groups(df, keys, ordering, name)
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str],
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep the newest row per key; the schema is unchanged.

    The newest row has the greatest ``order_by`` (NULL lowest); remaining ties
    go to the row greatest on ``tie_break`` (default: the other columns in
    table order, NULL lowest), so the result does not depend on input order.
    Keys are compared column by column, so (1, 23) and (12, 3) stay apart,
    and NULL keys form one group.
    """
    rank = "__recency_rank"
    return (recency_rank(df, keys, order_by, tie_break, rank)
            .where(F.col(rank) == 1).drop(rank))
