"""Ride-hailing pipeline: six CSV change feeds -> bronze -> silver current state -> gold history.

Silver holds the newest row per key (customers, drivers, locations,
vehicles, payments) or the incrementally loaded trips; gold keeps type-2
history of each.  Scheduled daily runs are replayed in one pass from the
change log and each row's arrival day (from its file name); this gives the
tables that running the daily job once per arrival day leaves behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import exact_sum
from strata.functions.text import digits_only, full_name, online_payment_status
from strata.functions.time import EMPTY_MARK, arrival_day, audit_timestamp, empty_mark, open_end
from strata.operators.dedup import latest_per_key, recency_rank
from strata.operators.history import (
    as_of, broken_intervals, current_versions, opened_versions, with_validity,
)
from strata.operators.merge import after_high_water, upsert_by_key, upsert_if_newer
from strata.plans.parallel import each
from strata.schemas import CDC, RIDE_FEEDS, RIDE_LOG_TABLES
from strata.session import new_run_dir, use_utc
from strata.sources.keyed import RunLog
from strata.sources.tables import TableStore, read_source, with_counts

DAY = "arrival_day"
AUDIT = "process_timestamp"
HISTORY_NAMES = {
    "customers": "DimCustomers", "drivers": "DimDrivers", "locations": "DimLocations",
    "vehicles": "DimVehicles", "payments": "DimPayments", "trips": "FactTrips",
}
SILVER_NAMES = {"customers": "customers", "drivers": "drivers", "locations": "locations",
                "vehicles": "vehicles", "payments": "payments", "trips": "trips_v2"}
DEFAULT_AS_OF = dt.datetime(2026, 4, 15, 12, 0, 0)


@dataclass(frozen=True)
class Entity:
    """How one ride feed becomes its silver table.

    ``derived`` maps new column names to expressions over bronze columns;
    ``dropped`` are the bronze inputs they replace.  ``audited`` silver
    tables carry the run's ``process_timestamp``.
    """
    name: str
    key: str
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()
    dropped: tuple[str, ...] = ()
    audited: bool = True

    @property
    def columns(self) -> list[str]:
        """Silver columns without the audit column, in output order."""
        bronze = [c for c in RIDE_FEEDS[self.name].fieldNames() if c not in self.dropped]
        return [*bronze, *[n for n, _ in self.derived]]

    def cleanse(self, bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Bronze rows in silver shape (no audit column), plus ``carry`` columns."""
        kept = [c for c in RIDE_FEEDS[self.name].fieldNames() if c not in self.dropped]
        return bronze.select(*kept, *[fn().alias(n) for n, fn in self.derived], *carry)


_NAME_AND_PHONE = (
    ("full_name", lambda: full_name("first_name", "last_name")),
    ("cleaned_phone_number", lambda: digits_only("phone_number")),
)

ENTITIES = {
    "customers": Entity("customers", "customer_id", _NAME_AND_PHONE,
                        ("first_name", "last_name", "phone_number")),
    "drivers": Entity("drivers", "driver_id", _NAME_AND_PHONE,
                      ("first_name", "last_name", "phone_number")),
    "locations": Entity("locations", "location_id"),
    "vehicles": Entity("vehicles", "vehicle_id"),
    "payments": Entity("payments", "payment_id",
                       (("online_payment_status", lambda: online_payment_status()),)),
    "trips": Entity("trips", "trip_id", audited=False),
}
TRIP_COLUMNS = ENTITIES["trips"].columns


def replayed_run_time(day: Column) -> Column:
    """Processing time stamped by the replayed run of an arrival day: that
    day's midnight, UTC."""
    return F.to_timestamp(day)


# -- reading --------------------------------------------------------------------

def feed_log(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The landed change log of a feed, with ``source_file``."""
    return read_source(spark, source_dir, RIDE_LOG_TABLES[entity])


def bronze_of(log: DataFrame) -> DataFrame:
    """A feed's bronze table: the landed rows without their file name, repeats kept."""
    return log.drop("source_file") if "source_file" in log.columns else log


def with_arrival_day(log: DataFrame) -> DataFrame:
    return log.withColumn(DAY, arrival_day("source_file"))


# -- silver -----------------------------------------------------------------------

def silver_current(entity: str, bronze: DataFrame,
                   run_time: dt.datetime | Column | None = None) -> DataFrame:
    """Current state of a feed: cleansed, newest row per key (NULL keys form
    one group; ties go to the row greatest on the other silver columns), and
    the run's processing time."""
    spec = ENTITIES[entity]
    rows = spec.cleanse(bronze)
    best = latest_per_key(rows, [spec.key], CDC)
    return best.withColumn(AUDIT, audit_timestamp(run_time)) if spec.audited else best


def trips_first_load(bronze: DataFrame) -> DataFrame:
    """First run of the incremental trip load: every row, newest per trip_id."""
    return latest_per_key(ENTITIES["trips"].cleanse(bronze), ["trip_id"], CDC)


def trips_next_load(target: DataFrame, bronze: DataFrame) -> DataFrame:
    """One later run of the incremental trip load.

    Rows strictly newer than the target's newest time (the high-water mark)
    are reduced to the newest per trip_id and replace the target's row of
    that trip or are added; rows at or before the mark, or with NULL time,
    are skipped for good, even for new trips.  NULL trip_ids never match.
    """
    batch = latest_per_key(after_high_water(ENTITIES["trips"].cleanse(bronze), target, CDC),
                           ["trip_id"], CDC)
    return upsert_by_key(target, batch, ["trip_id"])


def day_marks(log: DataFrame, stored: dt.datetime | None = None) -> DataFrame:
    """``arrival_day, mark``: the high-water mark each day's run starts from --
    the newest non-null time among rows of earlier days, 1900-01-01 if none --
    and ``first`` for the first day.  Files without a date in their name form
    one run before all days.

    With ``stored``, the mark of a table that earlier runs have loaded, no day is the first.
    The input to the window is one row per arrival day, bounded by the
    calendar span of the feed rather than by its volume.
    """
    least = empty_mark() if stored is None else F.lit(stored).cast("timestamp")
    per_day = with_arrival_day(log).groupBy(DAY).agg(F.max(CDC).alias("__day_max"))
    w = Window.orderBy(DAY)
    return per_day.select(
        DAY,
        F.greatest(F.max("__day_max").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   least).alias("mark"),
        ((F.row_number().over(w) == 1) & F.lit(stored is None)).alias("first"))


def _with_marks(log: DataFrame, stored: dt.datetime | None = None) -> DataFrame:
    # One row per arrival day: bounded by the calendar, safe to broadcast.
    marks = day_marks(log, stored).withColumnRenamed(DAY, "__mark_day")
    return (with_arrival_day(log)
            .join(F.broadcast(marks), F.col(DAY).eqNullSafe(F.col("__mark_day"))).drop("__mark_day"))


def trips_loaded(log: DataFrame, stored: dt.datetime | None = None) -> DataFrame:
    """Trip rows the daily incremental runs take: all rows of the first day,
    then rows strictly newer than the mark of their day's run.  ``stored`` is the mark that
    runs before ``log`` have left."""
    m = _with_marks(log, stored)
    return m.where(F.col("first") | (F.col(CDC) > F.col("mark"))).drop("mark", "first")


def trips_skipped(log: DataFrame) -> DataFrame:
    """Trip rows the incremental runs never take, with the mark that stopped them."""
    m = _with_marks(log)
    return (m.where(~F.col("first") & (F.col(CDC).isNull() | (F.col(CDC) <= F.col("mark"))))
            .select("trip_id", CDC, "trip_status", "source_file", "mark"))


def newest_loaded_trips(loaded: DataFrame) -> DataFrame:
    """The rows that incremental runs leave in silver, from the rows they load.

    A row loaded by a later run is strictly newer than every row loaded
    before it, so the final row of a trip is its newest loaded row.  NULL
    trip_ids never match: each run that loads them adds its newest one.
    """
    group = F.when(F.col("trip_id").isNull(), F.col(DAY)).alias("__null_run")
    best = latest_per_key(loaded.select(*TRIP_COLUMNS, group), ["trip_id", "__null_run"], CDC,
                          tie_break=[c for c in TRIP_COLUMNS if c not in ("trip_id", CDC)])
    return best.select(*TRIP_COLUMNS)


def trips_after_daily_runs(log: DataFrame) -> DataFrame:
    """Silver trips after one incremental run per arrival day."""
    return newest_loaded_trips(trips_loaded(log))


def silver_after_daily_upserts(entity: str, log: DataFrame) -> DataFrame:
    """Silver after one run per arrival day, each rereading all bronze rows
    landed so far and upserting the newest row per key if not older.

    Per key, the newest time so far only moves forward, so every run after
    the first replaces the row -- unless the first row written had a NULL
    time, which blocks every later update.  NULL keys never match: each run
    from the first NULL-key day on adds the newest NULL-key row seen so far.
    """
    spec = ENTITIES[entity]
    cols = spec.columns
    tie = [c for c in cols if c not in (spec.key, CDC)]
    rows = spec.cleanse(with_arrival_day(log), carry=[DAY])
    daily = latest_per_key(rows, [spec.key, DAY], CDC, tie_break=tie)
    last_day = rows.agg(F.max(DAY).alias("__last")).scalar()

    keyed = daily.where(F.col(spec.key).isNotNull())
    by_day = Window.partitionBy(spec.key).orderBy(DAY)
    by_rank = Window.partitionBy(spec.key).orderBy(
        *[F.col(c).desc_nulls_last() for c in [CDC, *tie]])
    keyed = (keyed.withColumn("__stuck", F.first(CDC).over(by_day).isNull())
             .withColumn("__first", F.row_number().over(by_day) == 1)
             .withColumn("__best", F.row_number().over(by_rank) == 1)
             .where(F.when(F.col("__stuck"), F.col("__first")).otherwise(F.col("__best")))
             .withColumn(AUDIT, replayed_run_time(F.when(F.col("__stuck"), F.col(DAY))
                                          .otherwise(last_day))))

    # NULL keys: one row per run day from the first NULL-key day on, holding
    # the newest NULL-key row so far.  Inputs are one row per arrival day.
    runs = rows.select(DAY).distinct().select(DAY, F.lit(1).alias("__marker"),
                                              F.lit(None).alias("__row"))
    nulls = daily.where(F.col(spec.key).isNull()).select(
        DAY, F.lit(0).alias("__marker"), F.struct(CDC, *tie, spec.key).alias("__row"))
    running = Window.orderBy(DAY, "__marker").rowsBetween(Window.unboundedPreceding, 0)
    null_rows = (runs.unionByName(nulls, allowMissingColumns=False)
                 .withColumn("__best", F.max("__row").over(running))
                 .where((F.col("__marker") == 1) & F.col("__best").isNotNull())
                 .select(*[F.col(f"__best.{c}").alias(c) for c in cols],
                         replayed_run_time(F.col(DAY)).alias(AUDIT)))
    out_cols = [*cols, AUDIT]
    return keyed.select(*out_cols).unionByName(null_rows.select(*out_cols))


# -- gold history -----------------------------------------------------------------

def versions_of_daily_runs(entity: str, log: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The versions that one snapshot per arrival day opens, from the rows that reach silver.

    For trips, ``log`` holds the rows the incremental runs load (:func:`trips_loaded`)."""
    spec = ENTITIES[entity]
    if not spec.audited:
        return opened_versions(log.select(*spec.columns, DAY), spec.key, CDC, DAY, known=known)
    changes = spec.cleanse(with_arrival_day(log), carry=[DAY]) \
        .withColumn(AUDIT, F.lit(None).cast("timestamp")).select(*spec.columns, AUDIT, DAY)
    tie = [c for c in spec.columns if c not in (spec.key, CDC)]
    return opened_versions(changes, spec.key, CDC, DAY, tie, replayed_run_time, AUDIT, known)


def history_after_daily_runs(entity: str, log: DataFrame) -> DataFrame:
    """Type-2 history after one snapshot per arrival day of the silver table, in one pass."""
    rows = trips_loaded(log) if entity == "trips" else log
    return with_validity(versions_of_daily_runs(entity, rows), ENTITIES[entity].key, CDC)


def silver_rows_per_run(entity: str, log: DataFrame) -> DataFrame:
    """``run_day, rows, added``: silver rows after each run of :func:`silver_after_daily_upserts`.

    A key adds one row on its first arrival day.  Rows without a key add one row with every run
    from their first day on.  The window sees one row per arrival day."""
    key = ENTITIES[entity].key
    days = with_arrival_day(log).groupBy(DAY).agg(F.count_if(F.col(key).isNull()).alias("null_keys"))
    new = (with_arrival_day(log).where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.min(F.coalesce(DAY, F.lit(EMPTY_MARK.date()))).alias("first")).groupBy("first").agg(F.count("*").alias("new")))
    so_far = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    added = (F.coalesce("new", F.lit(0)) + (F.sum("null_keys").over(so_far) > 0).cast("long")).alias("added")
    return (days.join(F.broadcast(new), F.coalesce(DAY, F.lit(EMPTY_MARK.date())) == F.col("first"), "left").select(DAY, added)
            .select(F.col(DAY).alias("run_day"), F.sum("added").over(so_far).alias("rows"), "added"))


# -- reports ------------------------------------------------------------------------

def trip_version_rank(log: DataFrame) -> DataFrame:
    """Every trip row numbered from its trip's newest version (1) to oldest.

    A full ranking keeps every row, so a trip_id group holding a large share
    of the log (NULL ids, a replayed key) is spread over several tasks.
    """
    ranked = recency_rank(log, ["trip_id"], CDC,
                          tie_break=[c for c in log.columns if c not in ("trip_id", CDC)],
                          skew_safe=True)
    return ranked.select("trip_id", CDC, "trip_status", "source_file", "version_rank")


def payments_by_online_status(silver: DataFrame) -> DataFrame:
    return silver.groupBy("online_payment_status").agg(
        F.count(F.lit(1)).alias("payments"), exact_sum("amount").alias("amount"))


def trips_per_customer(trips: DataFrame) -> DataFrame:
    """Trips, completed trips and completed fares per customer.

    Silver trips hold one row per non-null trip_id, so counting non-null
    ids counts distinct trips.  All three are plain partial aggregations: a
    customer holding a large share of all trips is summed map-side, and only
    one row per customer and map partition is shuffled.
    """
    done = F.col("trip_status") == "Completed"
    return trips.groupBy("customer_id").agg(
        F.count("trip_id").alias("trips"),
        F.count(F.when(done, F.col("trip_id"))).alias("completed"),
        exact_sum(F.when(done, F.col("fare_amount"))).alias("fare"))


def trips_per_day_status(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("trip_start_time").alias("trip_date"), "trip_status").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("distance_km").alias("distance"))


def driver_trip_summary(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips per driver with the driver's current name and rating.

    Trips are counted per driver first, so the join sees one row per driver
    on each side.
    """
    counts = trips.where(F.col("driver_id").isNotNull()).groupBy("driver_id") \
        .agg(F.count(F.lit(1)).alias("trips"))
    names = drivers.where(F.col("driver_id").isNotNull()) \
        .select("driver_id", "full_name", "driver_rating")
    return counts.join(names, "driver_id", "left").select("driver_id", "trips", "full_name",
                                                          "driver_rating")


def trip_payment_reconciliation(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Match current trips with current payments by trip_id.

    Per trip_id seen on either side: the trip's status and fare, how many
    payments point at it and the sum of its successful payments, and a
    state: ``no_trip`` (payments for an unknown trip), ``no_payment``,
    ``amount_mismatch`` (a completed trip whose successful payments differ
    from the fare by more than half a cent, or are missing) or ``ok``.
    Payments are summed per trip first, so the full outer join pairs one
    row per trip on each side.
    """
    paid = (payments.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 exact_sum(F.when(F.col("payment_status") == "Success", F.col("amount")))
                 .alias("paid_amount")))
    t = trips.where(F.col("trip_id").isNotNull()).select(
        "trip_id", "trip_status", "fare_amount", F.lit(True).alias("__has_trip"))
    j = t.join(paid, "trip_id", "full_outer")
    fare, got = (F.col(c).try_cast("decimal(30,6)") for c in ("fare_amount", "paid_amount"))
    state = (F.when(F.col("__has_trip").isNull(), F.lit("no_trip"))
             .when(F.col("payments").isNull(), F.lit("no_payment"))
             .when((F.col("trip_status") == "Completed")
                   & (got.isNull() | fare.isNull()
                      | (F.abs(got - fare) > F.lit(0.005).cast("decimal(30,6)"))),
                   F.lit("amount_mismatch"))
             .otherwise(F.lit("ok")))
    return j.select("trip_id", "trip_status", "fare_amount",
                    F.coalesce("payments", F.lit(0)).alias("payments"), "paid_amount",
                    state.alias("state"))


def driver_vehicle_history(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Which vehicle version each driver drove, and when.

    Pairs every driver version that names a vehicle with each version of
    that vehicle whose validity overlaps it; the pair is valid on the
    overlap ``[max(valid_from), min(valid_to))``.  An equi-join on
    vehicle_id plus the overlap condition: a vehicle has at most one version
    per arrival day, so each driver version meets a bounded number of them,
    and adaptive execution splits a vehicle shared by many drivers.
    """
    d = drivers.where(F.col("vehicle_id").isNotNull()).select(
        "driver_id", "vehicle_id", "full_name", F.col("valid_from").alias("__d_from"),
        F.col("valid_to").alias("__d_to"))
    v = vehicles.select(
        F.col("vehicle_id").alias("__v_id"), "license_plate", "make", "model", "vehicle_type",
        F.col("valid_from").alias("__v_from"), F.col("valid_to").alias("__v_to"))
    j = d.join(v, (F.col("vehicle_id") == F.col("__v_id"))
               & (F.col("__d_from") < F.col("__v_to")) & (F.col("__v_from") < F.col("__d_to")))
    return j.select("driver_id", "vehicle_id", "full_name", "license_plate", "make", "model",
                    "vehicle_type",
                    F.greatest("__d_from", "__v_from").alias("valid_from"),
                    F.least("__d_to", "__v_to").alias("valid_to"))


def feed_quality(feed: str, log: DataFrame) -> DataFrame:
    """Faults in one feed's landed rows (see :func:`run_feed_quality_report`)."""
    key = ENTITIES[feed].key
    content = [c for c in log.columns if c != "source_file"]
    late = F.datediff(arrival_day("source_file"), F.to_date(CDC)) >= 2
    basic = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col(CDC).isNull()).alias("null_times"),
        F.count_if(late).alias("late_rows"))
    distinct_rows = log.select(*content).distinct()
    n_distinct = distinct_rows.agg(F.count(F.lit(1))).scalar()
    at_time = (distinct_rows.where(F.col(key).isNotNull() & F.col(CDC).isNotNull())
               .groupBy(key, CDC).agg(F.count(F.lit(1)).alias("__n")))
    tied = (at_time.groupBy(key).agg(F.max(F.struct(CDC, "__n")).alias("__top"))
            .agg(F.count_if(F.col("__top.__n") >= 2))).scalar()
    return basic.select(F.lit(feed).alias("feed"), "rows", "null_keys", "null_times",
                        (F.col("rows") - n_distinct).alias("repeated_rows"),
                        tied.alias("tied_keys"), "late_rows")


# -- the pipeline -------------------------------------------------------------------

class RidePipeline:
    """Ride jobs over the six change logs in ``source_dir``, writing into ``store``.

    With ``rebuild``, silver replaces what earlier runs have stored instead of merging into it."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore, rebuild: bool = False):
        self.spark = use_utc(spark)
        self.rebuild = rebuild
        self.source_dir = source_dir
        self.store = store
        self.counts: dict[str, int] = {}
        self._built: set[str] = set()

    @classmethod
    def for_job(cls, spark: SparkSession, source_dir: str, job: str) -> "RidePipeline":
        use_utc(spark)
        return cls(spark, source_dir, TableStore(spark, new_run_dir(spark, job)))

    def log(self, entity: str) -> DataFrame:
        return feed_log(self.spark, self.source_dir, entity)

    def silver(self, entity: str) -> DataFrame:
        """One run of a silver job from all of bronze, with its row count.

        The first run creates the table; a later run (a table left by an
        earlier run in the same store) merges into it: newest row per key,
        replaced if not older, or for trips the rows above the high-water
        mark, replaced by key.
        """
        name = f"silver.{SILVER_NAMES[entity]}"
        if name in self._built:
            return self.store.read(name)
        bronze = bronze_of(self.log(entity))
        target = self.store.read(name) if self.store.exists(name) and not self.rebuild else None
        if entity == "trips":
            nxt = trips_first_load(bronze) if target is None else trips_next_load(target, bronze)
        else:
            current = silver_current(entity, bronze)
            nxt = current if target is None else upsert_if_newer(
                target, current, [ENTITIES[entity].key], CDC)
        stored, rows = self.store.overwrite_counted(nxt, name)
        self.counts[SILVER_NAMES[entity]] = rows
        self._built.add(name)
        return stored

    def trips_daily(self) -> DataFrame:
        """Silver trips after one incremental run per arrival day."""
        name = "silver.trips_v2"
        if name not in self._built:
            self.store.overwrite(trips_after_daily_runs(self.log("trips")), name)
            self._built.add(name)
        return self.store.read(name)

    def history(self, entity: str) -> DataFrame:
        """History after one snapshot per arrival day, rebuilt from the change log."""
        name = f"gold.{HISTORY_NAMES[entity]}"
        if name not in self._built:
            self.store.overwrite(history_after_daily_runs(entity, self.log(entity)), name)
            self._built.add(name)
        return self.store.read(name)

    def refresh_silver(self) -> DataFrame:
        each(self.silver, ["customers", "drivers", "locations", "vehicles", "payments", "trips"])
        return with_counts(self.spark, [(SILVER_NAMES[e], self.counts[SILVER_NAMES[e]])
                                        for e in ENTITIES], "table_name", "rows")

    def snapshot_all(self) -> DataFrame:
        """All six histories after the daily runs, with version counts."""
        each(self.history, list(HISTORY_NAMES))
        parts = []
        for entity, table in HISTORY_NAMES.items():
            h = self.history(entity)
            parts.append(h.agg(F.lit(table).alias("table_name"),
                               F.count(F.lit(1)).alias("versions"),
                               F.count_if(F.col("valid_to") == open_end())
                               .alias("open_versions")))
        return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- streaming upkeep of silver ---------------------------------------------------

def streamed_silver(store: TableStore, entity: str, table: str) -> RunLog:
    """The silver table that :func:`upsert_feed_stream` keeps."""
    return RunLog(store.spark, store.location(table), [ENTITIES[entity].key], CDC)


def upsert_feed_stream(spark: SparkSession, entity: str, folder: str, store: TableStore,
                       table: str, checkpoint: str, files_per_batch: int | None = None):
    """Merge the files that arrived since the last run into the feed's silver table, as one batch.

    With ``files_per_batch`` they are merged in several batches of so many files.  Each
    batch is cleansed, reduced to the newest row per key, stamped
    with the batch's processing time and merged (replace if not older;
    NULL times keep the stored row; NULL keys never match).  Replaying a
    batch after a restart changes no business column and adds no row.
    """
    from strata.schemas import RIDE_FEEDS
    from strata.streaming.files import csv_stream, merge_each_batch

    target = streamed_silver(store, entity, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        target.merge(silver_current(entity, bronze_of(batch.drop("landed_file"))), batch_id)

    stream = csv_stream(spark, folder, RIDE_FEEDS[entity], files_per_batch)
    return merge_each_batch(stream, checkpoint, merge)


class DailyRideJob:
    """The scheduled ride job over feed folders that receive one file per day.

    A run lands every new file of every feed in bronze, each file once, and then
    derives silver and history from all landed rows in one pass per feed.  The result
    is what one run per arrival day would have left, however many days were pending.
    Bronze is the only state, so a run that stops midway loses no version, and running
    it again changes nothing.
    """

    FEEDS = ("customers", "drivers", "vehicles", "locations", "trips", "payments")

    def __init__(self, spark: SparkSession, store: TableStore, feeds_root: str,
                 checkpoint_root: str, feeds: Sequence[str] | None = None):
        self.spark = use_utc(spark)
        self.store = store
        self.feeds_root = feeds_root
        self.checkpoint_root = checkpoint_root
        self.feeds = tuple(feeds) if feeds else self.FEEDS

    def bronze_location(self, entity: str) -> str:
        return self.store.location(f"bronze.{entity}")

    def history(self, entity: str) -> DataFrame:
        """The entity's history: every version with its validity interval."""
        return self.store.read(f"gold.{HISTORY_NAMES[entity]}")

    def _bronze(self, entity: str) -> DataFrame:
        from strata.schemas import RIDE_FEEDS
        from strata.streaming.files import read_bronze

        return read_bronze(self.spark, self.bronze_location(entity), RIDE_FEEDS[entity])

    def _log(self, entity: str) -> DataFrame:
        from strata.streaming.files import LANDED_FILE

        return self._bronze(entity).withColumnRenamed(LANDED_FILE, "source_file")

    def _rebuild_silver(self, entity: str) -> None:
        log = self._log(entity)
        silver = (trips_after_daily_runs(log) if entity == "trips"
                  else silver_after_daily_upserts(entity, log))
        self.store.overwrite(silver, f"silver.{SILVER_NAMES[entity]}")

    def _rebuild_history(self, entity: str) -> None:
        self.store.overwrite(history_after_daily_runs(entity, self._log(entity)), f"gold.{HISTORY_NAMES[entity]}")

    def run(self) -> None:
        """Land all new files, then bring silver and history up to them."""
        from strata.schemas import RIDE_FEEDS
        from strata.streaming.files import ingest_feeds

        ingest_feeds(self.spark,
                     {e: (f"{self.feeds_root}/{e}", RIDE_FEEDS[e]) for e in self.feeds},
                     self.store.location("bronze"), f"{self.checkpoint_root}/landing")
        each(lambda job: job[0](job[1]),
             [(rebuild, e) for e in self.feeds for rebuild in (self._rebuild_history, self._rebuild_silver)])

    def report(self) -> DataFrame:
        """Rows per bronze, silver and history table after the last run."""
        tables = [table for e in self.feeds for table in (
            (f"bronze.{e}", self._bronze(e)),
            (f"silver.{SILVER_NAMES[e]}", self.store.read(f"silver.{SILVER_NAMES[e]}")),
            (f"gold.{HISTORY_NAMES[e]}", self.history(e)))]
        return with_counts(self.spark, each(lambda table: (table[0], table[1].count()), tables), "table_name", "rows")


# -- jobs: (spark, source_dir) -> DataFrame ----------------------------------------

def _silver_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return RidePipeline.for_job(spark, source_dir, f"ride_{entity}_silver").silver(entity)
    job.__name__ = f"run_{entity}_silver"
    job.__doc__ = f"Build silver {entity} from its feed in one run, with its row count."
    return job


run_customers_silver = _silver_job("customers")
run_drivers_silver = _silver_job("drivers")
run_locations_silver = _silver_job("locations")
run_vehicles_silver = _silver_job("vehicles")
run_payments_silver = _silver_job("payments")


def run_silver_refresh(spark, source_dir):
    return RidePipeline.for_job(spark, source_dir, "ride_silver_refresh").refresh_silver()


def run_customers_daily_upsert(spark, source_dir):
    """Silver customers after one reread-and-upsert run per arrival day."""
    p = RidePipeline.for_job(spark, source_dir, "ride_customers_daily_upsert")
    p.store.overwrite(silver_rows_per_run("customers", p.log("customers")), "runs.customers")
    return p.store.overwrite(silver_after_daily_upserts("customers", p.log("customers")),
                             "silver.customers")


def run_silver_rows_per_run(spark, source_dir):
    """Rows of silver customers after each daily run, and how many the run added."""
    return silver_rows_per_run("customers", RidePipeline.for_job(spark, source_dir, "ride_run_counts").log("customers"))


def run_gold_snapshot(spark, source_dir):
    return RidePipeline.for_job(spark, source_dir, "ride_gold_snapshot").snapshot_all()


def run_driver_state_as_of(spark, source_dir, instant: dt.datetime = DEFAULT_AS_OF):
    """Each driver's version valid at ``instant``."""
    h = RidePipeline.for_job(spark, source_dir, "ride_driver_as_of").history("drivers")
    return as_of(h, F.lit(instant).cast("timestamp")).select(
        "driver_id", "vehicle_id", "driver_rating", "city", "full_name", "cleaned_phone_number",
        "valid_from", "valid_to")


def run_fact_trips_current(spark, source_dir):
    h = RidePipeline.for_job(spark, source_dir, "ride_fact_trips_current").history("trips")
    return current_versions(h).select("trip_id", "trip_status", "fare_amount", CDC,
                                      "valid_from")


def run_history_interval_check(spark, source_dir):
    p = RidePipeline.for_job(spark, source_dir, "ride_history_interval_check")
    each(p.history, list(HISTORY_NAMES))
    parts = []
    for entity, table in HISTORY_NAMES.items():
        bad = broken_intervals(p.history(entity), ENTITIES[entity].key)
        parts.append(bad.agg(F.lit(table).alias("table_name"),
                             F.count(F.lit(1)).alias("keys"),
                             F.count_if("bad").alias("bad_keys")))
    return _union(parts)


def run_trip_high_water_mark(spark, source_dir):
    from strata.operators.merge import high_water_mark
    p = RidePipeline.for_job(spark, source_dir, "ride_trip_high_water_mark")
    return high_water_mark(p.trips_daily(), CDC)


def run_trips_skipped_by_mark(spark, source_dir):
    p = RidePipeline.for_job(spark, source_dir, "ride_trips_skipped_by_mark")
    return p.store.overwrite(trips_skipped(p.log("trips")), "quality.trips_skipped_by_mark")


def run_trip_version_rank(spark, source_dir):
    use_utc(spark)
    return trip_version_rank(feed_log(spark, source_dir, "trips"))


def run_payments_by_online_status(spark, source_dir):
    p = RidePipeline.for_job(spark, source_dir, "ride_payments_by_online_status")
    return payments_by_online_status(p.silver("payments"))


def run_trips_per_customer(spark, source_dir):
    p = RidePipeline.for_job(spark, source_dir, "ride_trips_per_customer")
    return trips_per_customer(p.trips_daily())


def run_trips_per_day_status(spark, source_dir):
    p = RidePipeline.for_job(spark, source_dir, "ride_trips_per_day_status")
    return trips_per_day_status(p.trips_daily())


def run_driver_trip_summary(spark, source_dir):
    p = RidePipeline.for_job(spark, source_dir, "ride_driver_trip_summary")
    return driver_trip_summary(p.trips_daily(), p.silver("drivers"))


def run_trip_payment_reconciliation(spark, source_dir):
    """Current trips against current payments; written to a quality table."""
    p = RidePipeline.for_job(spark, source_dir, "ride_trip_payment_reconciliation")
    return p.store.overwrite(trip_payment_reconciliation(p.trips_daily(), p.silver("payments")),
                             "quality.trip_payment_reconciliation")


def run_driver_vehicle_history(spark, source_dir):
    """Driver and vehicle histories joined on their overlapping validity."""
    p = RidePipeline.for_job(spark, source_dir, "ride_driver_vehicle_history")
    each(p.history, ["drivers", "vehicles"])
    return driver_vehicle_history(p.history("drivers"), p.history("vehicles"))


def run_feed_quality_report(spark, source_dir):
    """Per feed: rows, NULL keys, NULL times, repeated rows, keys whose newest
    time is carried by differing rows, and rows landed two or more days late."""
    use_utc(spark)
    return _union([feed_quality(f, feed_log(spark, source_dir, f))
                   for f in ("customers", "drivers", "vehicles", "locations", "trips",
                             "payments")])
