"""Runs that change stored tables in place give what one pass over the whole log gives."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import upsert_if_newer
from strata.plans import checks, ride, ride_runs
from strata.schemas import CDC
from strata.sources.keyed import KeyedTable, RunLog
from strata.sources.tables import TableStore


def bag(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def files_of(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_merge_leaves_other_buckets_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    table = KeyedTable(spark, path, ["k"], buckets=8)
    table.merge(spark.range(100).select(F.col("id").alias("k"), F.lit(5).alias("t"), F.lit("old").alias("v")), "t")
    before = files_of(path)
    batch = spark.createDataFrame([(1, 6, "new"), (2, 4, "late"), (3, None, "untimed"), (500, 1, "added")], "k long, t int, v string")
    touched = table.merge(batch, "t", 1)
    kept = {f: m for f, m in before.items() if int(f.split("key_bucket=")[1].split("/")[0]) not in touched}
    assert kept and kept.items() <= files_of(path).items()
    rows = {r.k: r.v for r in table.read().collect()}
    assert len(rows) == table.read().count() == 101
    assert (rows[1], rows[2], rows[3], rows[500]) == ("new", "old", "old", "added")


@pytest.mark.parametrize("cdc", [None, "t"])
def test_a_repeated_run_adds_nothing(spark, tmp_path, cdc):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=4)
    first = spark.createDataFrame([(1, 1), (None, 1)], "k long, t int")
    later = spark.createDataFrame([(1, 2), (2, 2), (None, 2)], "k long, t int")
    table.merge(first, cdc, 0)
    for _ in range(3):
        table.merge(later, cdc, 1)
    assert bag(table.read()) == sorted([(1, 2), (2, 2), (None, 1), (None, 2)], key=repr)
    table.merge(later.limit(0), cdc, 2)
    assert table.read().count() == 4


def test_run_log_equals_merging_run_after_run(spark, tmp_path):
    schema = "k long, t int, v string"
    runs = [[(1, 5, "a"), (2, None, "a"), (3, 5, "a"), (None, 1, "a")],
            [(1, 5, "b"), (2, 9, "b"), (3, 4, "b"), (4, None, "b")],
            [(1, None, "c"), (4, 7, "c"), (5, 1, "c"), (None, None, "c")],
            [(1, 5, "d"), (3, None, "d"), (5, 1, "d")],
            [(1, 4, "e"), (5, 0, "e"), (6, 2, "e"), (None, 1, "a")]]
    log, want = RunLog(spark, str(tmp_path / "t"), ["k"], "t"), None
    for run, rows in enumerate(runs):
        batch = spark.createDataFrame(rows, schema)
        want = batch if want is None else upsert_if_newer(want, batch, ["k"], "t")
        for _ in range(2):  # every run is repeated, as after a failure
            log.merge(batch, run)
        assert bag(log.read()) == bag(want)


@pytest.mark.parametrize("entity", ["customers", "locations", "trips"])
def test_history_run_by_run_equals_one_pass(spark, folder, tmp_path, entity):
    log = ride.feed_log(spark, folder, entity)
    runs = ride_runs.RideRuns(spark, str(tmp_path / "t"))
    logs = ride_runs.in_runs(log, later=3)
    assert len(logs) == 4 and sum(part.count() for part in logs) == log.count()
    for run, part in enumerate(logs):
        runs.advance_history(entity, part, run)
        if run in (0, 2, 3):  # a run that stopped is repeated
            runs.advance_history(entity, part, run)
    want = ride.history_after_daily_runs(entity, log)
    assert bag(runs.history(entity), want.columns) == bag(want)
    if entity == "trips":
        assert bag(runs.silver("trips").read(), ride.TRIP_COLUMNS) == bag(ride.trips_after_daily_runs(log))


def test_later_loads_read_only_changes_after_the_mark(spark, small, tmp_path):
    runs = ride_runs.RideRuns(spark, str(tmp_path / "t"))
    first, second = ride_runs.in_runs(ride.feed_log(spark, small, "trips"))
    assert runs.stored_mark(0) is None
    runs.load_trips(first, 0)
    runs.land_trips(second, 1)
    mark = runs.stored_mark(1)
    assert mark == runs.silver("trips").read().agg(F.max(CDC)).first()[0]
    plan = runs.new_trips(mark)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThan({CDC}," in plan and "change_day#" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_merge_report_tells_what_happened_to_each_key(spark, folder):
    changes = ride_runs.run_merge_changes(spark, folder).collect()
    logs = {e: ride.with_arrival_day(ride.feed_log(spark, folder, e)) for e in ride_runs.MERGED_ENTITIES}
    newest = max(log.agg(F.max(ride.DAY)).first()[0] for log in logs.values())
    for entity, log in logs.items():
        key, is_new = ride.ENTITIES[entity].key, F.coalesce(F.col(ride.DAY) == F.lit(newest), F.lit(False))
        old, new = (({r[key]: r[CDC] for r in ride.silver_current(entity, log.where(c)).collect()}) for c in (~is_new, is_new))
        old.pop(None, None)
        want = {k: ("inserted" if k not in old else "replaced" if t and old[k] and t >= old[k] else "kept", old.get(k), t)
                for k, t in new.items()}
        assert {r.key_value: (r.change, r.old_time, r.new_time) for r in changes if r.table_name == entity} == want


def test_rows_per_run_add_up(spark, folder):
    log = ride.feed_log(spark, folder, "customers")
    counts = ride.silver_rows_per_run("customers", log).orderBy("run_day").collect()
    assert counts[-1].rows == ride.silver_after_daily_upserts("customers", log).count() == sum(r.added for r in counts)
    days = sorted((r.run_day for r in counts if r.run_day))
    part = ride.with_arrival_day(log).where(F.coalesce(F.col(ride.DAY) <= F.lit(days[len(days) // 2]), F.lit(True))).drop(ride.DAY)
    middle = next(r.rows for r in counts if r.run_day == days[len(days) // 2])
    assert middle == ride.silver_after_daily_upserts("customers", part).count()


def test_cleanup_removes_what_nothing_needs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    rows = lambda n: spark.range(n).withColumn("x", F.rand(1))
    store.overwrite(rows(1000), "silver.a")
    with store.reading("silver.a") as old:
        store.overwrite(rows(2000), "silver.a")
        with pytest.raises(Exception):  # a write that stops half-way
            store.overwrite(rows(10).withColumn("y", F.raise_error(F.lit("stop"))), "silver.a")
        assert len(store.cleanup()) == 1 and old.count() == 1000 and store.read("silver.a").count() == 2000
    size = store.stored_bytes("silver.a")
    assert len(store.cleanup()) == 1 and store.stored_bytes("silver.a") < size
    assert store.cleanup() == [] and store.read("silver.a").count() == 2000
    other = TableStore(spark, store.root)
    other.overwrite(rows(5), "silver.a")
    assert other.cleanup() == []  # the older copy is not its own


def test_storage_stays_level_over_refreshes(spark, small):
    first = {r.table_name: r.rows for r in checks.run_publish_tables(spark, small).collect()}
    found = checks.run_storage_cleanup(spark, small).collect()
    assert {r.table_name: r.rows for r in found} == first
    assert all(0 < r.second_bytes <= 1.1 * r.first_bytes for r in found)
