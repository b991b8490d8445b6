"""How reported ride revenue changes as later runs bring late and corrected trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import EXACT
from strata.operators.dedup import latest_per_key
from strata.plans.ride import DAY, TRIP_COLUMNS, feed_log, trips_loaded
from strata.schemas import CDC
from strata.session import use_utc


def revenue_restatements(log: DataFrame) -> DataFrame:
    """One row per trip date and run that changed the date's report of completed trips and their fares.

    ``log`` is the trip feed; each arrival day is one run of the incremental trip load.  A run changes a date
    where a trip came to count, stopped counting or has another fare.  ``completed`` and ``fare``
    are the report after the run, ``completed_before`` and ``fare_before`` the one before it.

    Each change of a trip takes its old fare out of the report and puts the new one in, so no run's
    table is built.  Fares are added in decimals, which leaves nothing behind when one is taken out again;
    only while a date holds a fare that does not fit (see ``EXACT``) is its report a floating-point sum.
    Windows see one row per run of a trip or of a date."""
    ties = [c for c in TRIP_COLUMNS if c not in ("trip_id", CDC)]
    versions = latest_per_key(trips_loaded(log).select(*TRIP_COLUMNS, DAY), ["trip_id", DAY], CDC, ties)
    counts = (F.col("trip_status") == "Completed") & F.col("trip_start_time").isNotNull()
    now = F.when(counts, F.struct(F.to_date("trip_start_time").alias("trip_date"), F.col("fare_amount").alias("fare")))
    # Rows without a trip_id replace nothing.
    before = F.when(F.col("trip_id").isNotNull(),
                    F.lag("now").over(Window.partitionBy("trip_id").orderBy(DAY)))
    changes = (versions.select("trip_id", DAY, now.alias("now")).withColumn("before", before)
               .where(~F.col("now").eqNullSafe(F.col("before")))
               .select(DAY, F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("trip")),
                                              F.struct(F.lit(-1).alias("sign"), F.col("before").alias("trip")))).alias("change"))
               .where("change.trip is not null").select(DAY, "change.sign", "change.trip.*"))
    exact = F.col("fare").try_cast(EXACT)
    per_run = changes.groupBy("trip_date", DAY).agg(
        F.sum("sign").alias("trips"),
        F.sum(F.when(F.col("fare").isNotNull(), F.col("sign")).otherwise(0)).alias("fares"),
        F.sum(F.when(F.col("fare").isNotNull() & exact.isNull(), F.col("sign")).otherwise(0)).alias("unfit"),
        F.try_sum(F.when(F.col("sign") > 0, exact).otherwise(-exact)).alias("exact"),
        F.sum(F.col("sign") * F.col("fare")).alias("plain"))
    runs = Window.partitionBy("trip_date").orderBy(DAY)
    so_far = runs.rowsBetween(Window.unboundedPreceding, 0)
    fare = (F.when(F.sum("fares").over(so_far) == 0, None)
            .when(F.sum("unfit").over(so_far) > 0, F.sum("plain").over(so_far))
            .otherwise(F.coalesce(F.try_sum("exact").over(so_far).cast("double"), F.sum("plain").over(so_far))))
    reports = per_run.select("trip_date", DAY, F.sum("trips").over(so_far).alias("completed"), fare.alias("fare"))
    return reports.select("trip_date", F.col(DAY).alias("run_date"), "completed", "fare",
                          F.lag("completed", 1, 0).over(runs).alias("completed_before"),
                          F.lag("fare").over(runs).alias("fare_before"))


def run_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return revenue_restatements(feed_log(spark, source_dir, "trips"))
