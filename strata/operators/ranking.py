"""Ranking rows within groups when one group may hold a large share of all rows.

A window ``row_number() over (partition by key order by ...)`` sends every row of a key to
one task.  Here all rows are range-partitioned by key and order instead, which splits a large
group over several tasks; each part numbers its own rows, and the counts of the parts before
it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir

_GROUP = "__group"
_PART = "__part"


def rank_within_groups(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column],
                       name: str) -> DataFrame:
    """``row_number() over (partition by keys order by ordering)`` for groups of any size.

    NULL keys form one group.  The partitioned rows are written once to the shared folder,
    which fixes each row's part however later reads are split.
    """
    spark = df.sparkSession
    group = F.to_json(F.struct(*[F.col(k) for k in keys])).alias(_GROUP)
    path = new_run_dir(spark, "ranking")
    (df.select("*", group).repartitionByRange(F.col(_GROUP), *ordering)
     .withColumn(_PART, F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    # Parts are ranges, so neighbours share at most one group: groups that span parts
    # give at most two rows per part, few enough to broadcast.
    before = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(_GROUP, _PART).agg(F.count(F.lit(1)).alias("__n"))
               .select(_GROUP, _PART, F.sum("__n").over(before).alias("__before"))
               .where(F.col("__before").isNotNull()))
    inside = Window.partitionBy(_PART, _GROUP).orderBy(*ordering)
    return (rows.withColumn(name, F.row_number().over(inside))
            .join(F.broadcast(offsets), [_GROUP, _PART], "left")
            .withColumn(name, (F.col(name) + F.coalesce("__before", F.lit(0))).cast("int"))
            .select(*df.columns, name))
