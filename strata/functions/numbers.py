"""Numeric aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact accumulator for sums of doubles: 28 integer and 10 fraction digits.
EXACT = "decimal(38,10)"


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles computed exactly in decimal and returned as a double.

    Floating-point addition depends on order, so a plain sum can change in
    its last digits with the partitioning; the decimal sum is the same for
    any split of the data.  NULLs are ignored; NULL when all are NULL.  Where
    a value is NaN, infinite or has more than 28 integer digits, or the sum has,
    the result is the plain floating-point sum.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = c.try_cast(EXACT)
    unfit = F.count_if(c.isNotNull() & exact.isNull()) > 0
    return F.when(~unfit, F.coalesce(F.try_sum(exact).cast("double"), F.sum(c))).otherwise(F.sum(c))
