"""Ride tables brought forward run by run.

A run takes the feed files that arrived since the last one, one day's or several, and changes the stored
tables only where the new rows ask for it: bronze and history get one partition per run, silver is merged
in place.  A run that is repeated replaces its own partitions and reads only those before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import with_validity
from strata.operators.merge import high_water_mark
from strata.plans.parallel import each
from strata.plans.ride import (
    DAY, ENTITIES, HISTORY_NAMES, feed_log, newest_loaded_trips, silver_current, trips_loaded,
    versions_of_daily_runs, with_arrival_day,
)
from strata.schemas import CDC
from strata.session import new_run_dir, has_partitions, use_utc
from strata.sources.keyed import KeyedTable

RUN = "run"
CHANGE_DAY = "change_day"
MERGED_ENTITIES = ("customers", "drivers", "locations", "vehicles", "payments")


class RideRuns:
    """Bronze, silver and history of the ride feeds under ``root``.  Runs are numbered upwards."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = use_utc(spark), root

    def silver(self, entity: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/silver/{entity}", [ENTITIES[entity].key])

    def _write_run(self, rows: DataFrame, path: str, run: int, *parts: str) -> None:
        (rows.withColumn(RUN, F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN, *parts).parquet(path))

    def _before(self, path: str, run: int) -> DataFrame | None:
        """Rows that earlier runs wrote under ``path``; None on the first run."""
        return self.spark.read.parquet(path).where(F.col(RUN) < run) if has_partitions(self.spark, path) else None

    # -- trips ---------------------------------------------------------------
    def land_trips(self, log: DataFrame, run: int) -> None:
        """Add a run's trip rows to bronze, in one folder per day of change, so that a bound on the change
        time leaves out whole folders."""
        rows = with_arrival_day(log).withColumn(CHANGE_DAY, F.to_date(CDC))
        self._write_run(rows.repartition(CHANGE_DAY), f"{self.root}/bronze/trips", run, CHANGE_DAY)

    def stored_mark(self, run: int) -> dt.datetime | None:
        """Newest change time in silver trips before ``run``, None before the first run.

        A run that is being repeated may have left newer rows there, so the mark is not newer than the
        rows that landed before it."""
        landed = self._before(f"{self.root}/bronze/trips", run)
        if run == 0 or landed is None or not self.silver("trips").exists():
            return None
        marks = high_water_mark(self.silver("trips").read(), CDC).union(high_water_mark(landed, CDC))
        return marks.agg(F.min("mark")).first()[0]

    def new_trips(self, mark: dt.datetime | None) -> DataFrame:
        """Bronze rows that changed after ``mark``: all rows if it is None.  Both bounds reach the scan."""
        bronze = self.spark.read.parquet(f"{self.root}/bronze/trips")
        if mark is None:
            return bronze
        return bronze.where((F.col(CHANGE_DAY) >= F.lit(mark.date())) & (F.col(CDC) > F.lit(mark)))

    def load_trips(self, log: DataFrame, run: int, history: bool = False) -> None:
        """Land a run's rows and merge those above the mark into silver; with ``history``, also open
        the versions they bring."""
        self.land_trips(log, run)
        mark = self.stored_mark(run)
        loaded = trips_loaded(self.new_trips(mark).where(F.col(RUN) == run), mark)
        if history:
            self._advance_history("trips", loaded, run)
        self.silver("trips").merge(newest_loaded_trips(loaded), run=run)

    # -- history ---------------------------------------------------------------
    def _advance_history(self, entity: str, rows: DataFrame, run: int) -> None:
        path, key = f"{self.root}/history/{entity}", ENTITIES[entity].key
        stored = self._before(path, run)
        known = None
        if stored is not None:  # only keys with new rows matter
            known = (stored.select(key, CDC).join(rows.select(key).distinct(), key, "left_semi")
                     .groupBy(key).agg(F.max(CDC).alias("last")))
        self._write_run(versions_of_daily_runs(entity, rows, known), path, run)

    def advance_history(self, entity: str, log: DataFrame, run: int) -> None:
        """Open the versions that the run's rows bring; the first run creates the history.

        A version is written once.  It ends where the key's next one begins, so closing it changes no
        stored row."""
        if entity == "trips":
            self.load_trips(log, run, history=True)
        else:
            self._advance_history(entity, log, run)

    def history(self, entity: str) -> DataFrame:
        """Every version with its validity interval."""
        opened = self.spark.read.parquet(f"{self.root}/history/{entity}").drop(RUN)
        return with_validity(opened, ENTITIES[entity].key, CDC)

    # -- silver ------------------------------------------------------------------
    def merge_changes(self, entity: str, log: DataFrame, run: int) -> DataFrame:
        """Merge a run's rows into the standing silver table and tell what happened to each key.

        Returns ``table_name, key_value, change, old_time, new_time``, stored before the merge."""
        key, table = ENTITIES[entity].key, self.silver(entity)
        rows = silver_current(entity, log.drop("source_file"))
        path = f"{self.root}/changes/{entity}"
        new = rows.select(F.col(key).alias("key_value"), F.col(CDC).alias("new_time"))
        if table.exists():
            old = table.stored_for(rows).select(F.col(key).alias("key_value"), F.col(CDC).alias("old_time"), F.lit(True).alias("known"))
            new = new.join(old, "key_value", "left")
        else:
            new = new.withColumns({"old_time": F.lit(None).cast("timestamp"), "known": F.lit(None).cast("boolean")})
        change = (F.when(F.col("known").isNull(), "inserted").when(F.col("new_time") >= F.col("old_time"), "replaced")
                  .otherwise("kept"))
        self._write_run(new.select(F.lit(entity).alias("table_name"), "key_value", change.alias("change"), "old_time", "new_time"),
                        path, run)
        table.merge(rows, CDC, run)
        return self.spark.read.parquet(path).where(F.col(RUN) == run).drop(RUN)


def in_runs(log: DataFrame, later: int = 1) -> list[DataFrame]:
    """The log cut by arrival day: the first day, then the other days in ``later`` equal parts.

    Rows of files without a date belong to the first part.  The days come to the driver."""
    days = sorted(row[0] for row in with_arrival_day(log).select(DAY).distinct().collect() if row[0])
    last = [days[0]] + [days[k * (len(days) - 1) // later] for k in range(1, later + 1)] if days else []
    tagged, parts, before = with_arrival_day(log), [], None
    for day in dict.fromkeys(last):
        part = F.col(DAY) <= F.lit(day)
        parts.append(tagged.where(F.coalesce(part, F.lit(True)) if before is None else part & (F.col(DAY) > F.lit(before))))
        before = day
    return [part.drop(DAY) for part in parts] or [log]


def _runs(spark: SparkSession, job: str) -> RideRuns:
    return RideRuns(spark, new_run_dir(spark, job))


def _history_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        runs = _runs(spark, f"ride_{entity}_history")
        for run, log in enumerate(in_runs(feed_log(spark, source_dir, entity))):
            runs.advance_history(entity, log, run)
        return runs.history(entity)
    job.__name__ = f"run_{entity}_history"
    job.__doc__ = f"Type-2 history of {entity} ({HISTORY_NAMES[entity]}), created by a first run and advanced by later ones."
    return job


run_customers_history = _history_job("customers")
run_drivers_history = _history_job("drivers")
run_locations_history = _history_job("locations")
run_vehicles_history = _history_job("vehicles")
run_payments_history = _history_job("payments")
run_trips_history = _history_job("trips")


def run_trips_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips after runs that each load only rows above the stored table's newest change time."""
    runs = _runs(spark, "ride_trips_incremental")
    for run, log in enumerate(in_runs(feed_log(spark, source_dir, "trips"))):
        runs.load_trips(log, run)
    return runs.silver("trips").read()


def run_merge_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the newest day's files into five standing silver tables and list the change to each key."""
    runs = _runs(spark, "ride_merge_changes")
    logs = {entity: feed_log(spark, source_dir, entity) for entity in MERGED_ENTITIES}
    newest = max(filter(None, each(lambda log: with_arrival_day(log).agg(F.max(DAY)).first()[0], logs.values())), default=None)

    def merge(entity: str) -> DataFrame:
        log = with_arrival_day(logs[entity])
        is_new = F.coalesce(F.col(DAY) == F.lit(newest), F.lit(False))
        runs.merge_changes(entity, log.where(~is_new).drop(DAY), 0)
        return runs.merge_changes(entity, log.where(is_new).drop(DAY), 1)

    changes, *others = each(merge, MERGED_ENTITIES)
    for other in others:
        changes = changes.unionByName(other)
    return changes
