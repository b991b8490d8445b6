"""Order money: recompute each order's amounts from its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAX_RATE = "0.05"
MONEY = "decimal(20,2)"
WIDE = "decimal(30,6)"
# Prices keep 14 fraction digits, so that only the line total is rounded.
PRICE = "decimal(27,14)"


def _half_up(c: Column) -> Column:
    # Spark's round() on decimals rounds half up.
    return F.round(c, 2).try_cast(MONEY)


def order_totals(orders: DataFrame, items: str = "items", fee: str = "delivery_fee") -> DataFrame:
    """Recompute the money of each order row from its nested lines.

    Exactly in decimal: line total = quantity x price rounded half-up to
    cents; subtotal = sum of line totals; taxes = 5% of the subtotal rounded
    half-up; total = subtotal + fee + taxes.  A NULL quantity or price nulls
    the subtotal, taxes and total; a NULL fee nulls the total.  A price that is
    not a number or has more than 13 integer digits counts as NULL.  Rows without a
    line give no row.  Adds ``line_count``, ``computed_subtotal``,
    ``computed_taxes``, ``computed_total`` (doubles) and ``first_item_id``;
    all work is per row (higher-order functions over the array), no shuffle.
    """
    line_totals = F.transform(
        F.col(items),
        lambda it: _half_up(it["quantity"].cast("decimal(10,0)") * it["price"].try_cast(PRICE)))
    any_null = F.exists(line_totals, lambda t: t.isNull())
    summed = F.aggregate(line_totals, F.lit(0).cast(MONEY), lambda acc, t: F.try_add(acc, t).try_cast(MONEY))
    subtotal = F.when(~any_null, summed)
    taxes = _half_up(subtotal.cast(WIDE) * F.lit(TAX_RATE).cast(WIDE))
    total = subtotal.cast(WIDE) + F.col(fee).try_cast(WIDE) + taxes.cast(WIDE)
    return (orders.where(F.size(items) > 0)
            .withColumn("line_count", F.size(items))
            .withColumn("computed_subtotal", subtotal.cast("double"))
            .withColumn("computed_taxes", taxes.cast("double"))
            .withColumn("computed_total", total.cast("double"))
            .withColumn("first_item_id", F.col(items)[0]["item_id"]))
