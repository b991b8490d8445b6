"""Data-quality jobs that span the ride and food pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import duplicate_keys, null_count, null_rows
from strata.plans.food import APPROX_RSD, GOLD, FoodPipeline, topic_key_estimates
from strata.plans.parallel import each
from strata.plans.ride import ENTITIES, HISTORY_NAMES, RidePipeline, feed_log
from strata.session import new_run_dir, use_utc
from strata.sources.tables import TableStore, read_source

RIDE_UNIQUE = ("customers", "drivers", "locations", "vehicles", "payments")
FOOD_UNIQUE = (("dim_restaurant", "restaurant_id"), ("fact_orders", "order_id"),
               ("dim_customers", "customer_id"))
FOOD_NOT_NULL = (("fact_order_items", "order_id"), ("fact_delivery_status", "order_id"),
                 ("fact_customer_actions", "order_id"))
# Child table and column, parent table and column.
RELATIONS = (
    ("payments", "trip_id", "trips_v2", "trip_id"),
    ("payments", "customer_id", "customers", "customer_id"),
    ("trips_v2", "customer_id", "customers", "customer_id"),
    ("trips_v2", "driver_id", "drivers", "driver_id"),
    ("trips_v2", "vehicle_id", "vehicles", "vehicle_id"),
    ("drivers", "vehicle_id", "vehicles", "vehicle_id"),
    ("fact_orders", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("fact_delivery_status", "order_id", "fact_orders", "order_id"),
    ("fact_customer_actions", "order_id", "fact_orders", "order_id"),
    ("fact_customer_actions", "customer_id", "dim_customers", "customer_id"),
)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pipelines(spark: SparkSession, source_dir: str, job: str):
    use_utc(spark)
    store = TableStore(spark, new_run_dir(spark, job))
    ride = RidePipeline(spark, source_dir, store)
    food = FoodPipeline(spark, read_source(spark, source_dir, "food_messages"), store)
    return store, ride, food


def _key_tables(ride: RidePipeline, food: FoodPipeline, with_not_null_extras: bool):
    each(ride.silver, RIDE_UNIQUE)
    each(food.silver, ["orders", "delivery_status", "restaurant_updates", "customer_actions"])
    gold = [name for name, _ in FOOD_UNIQUE]
    if with_not_null_extras:
        ride.trips_daily()
        gold += [name for name, _ in FOOD_NOT_NULL]
    each(food.gold, gold)
    tables = [(e, ENTITIES[e].key, ride.silver(e)) for e in RIDE_UNIQUE]
    tables += [(name, col, food.gold(name)) for name, col in FOOD_UNIQUE]
    if with_not_null_extras:
        tables.insert(5, ("trips_v2", "trip_id", ride.trips_daily()))
        tables += [(name, col, food.gold(name)) for name, col in FOOD_NOT_NULL]
    return tables


def run_check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once in tables whose key should be
    unique; failures are written to a quality table."""
    store, ride, food = _pipelines(spark, source_dir, "check_unique_keys")
    parts = [duplicate_keys(df, col).select(F.lit(name).alias("table_name"),
                                            F.lit(col).alias("column_name"),
                                            "key_value", "occurrences")
             for name, col, df in _key_tables(ride, food, False)]
    return store.overwrite(_union(parts), "quality.duplicate_keys")


def run_check_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL-key row counts per silver and gold table (zeros included); the
    failing rows are kept in one quality table per checked table."""
    store, ride, food = _pipelines(spark, source_dir, "check_not_null_keys")
    parts = []
    for name, col, df in _key_tables(ride, food, True):
        store.overwrite(null_rows(df, col), f"quality.null_{col}_{name}")
        parts.append(null_count(df, col).select(F.lit(name).alias("table_name"),
                                                F.lit(col).alias("column_name"),
                                                "null_rows"))
    return _union(parts)


def run_feed_distinct_keys_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and estimated distinct keys of every ride feed and topic.

    HyperLogLog++ at 1% relative standard deviation keeps a few kilobytes of
    state per source whatever the volume.
    """
    use_utc(spark)
    parts = []
    for feed in ("customers", "drivers", "vehicles", "locations", "trips", "payments"):
        log = feed_log(spark, source_dir, feed)
        parts.append(log.agg(F.lit(feed).alias("source"),
                             F.count(F.lit(1)).alias("exact_rows"),
                             F.approx_count_distinct(ENTITIES[feed].key, APPROX_RSD)
                             .alias("approx_keys")))
    parts.append(topic_key_estimates(read_source(spark, source_dir, "food_messages")))
    return _union(parts)


def run_check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relation between tables: child rows with a value, and those whose value is in
    no parent row; the latter are kept in one quality table per relation."""
    store, ride, food = _pipelines(spark, source_dir, "check_relationships")
    tables = {name: df for name, _, df in _key_tables(ride, food, True)}

    def orphans(relation: tuple[str, str, str, str]) -> DataFrame:
        child, column, parent, key = relation
        known = tables[parent].select(F.col(key).alias(column)).distinct()
        rows = tables[child].where(F.col(column).isNotNull()).join(known, column, "left_anti")
        return store.overwrite(rows, f"quality.orphans_{column}_{child}")

    parts = []
    for (child, column, parent, _), rows in zip(RELATIONS, each(orphans, RELATIONS)):
        parts.append(tables[child].agg(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.count(column).alias("checked_rows")).select(
            "*", rows.agg(F.count(F.lit(1))).scalar().alias("orphan_rows"),
            rows.agg(F.count_distinct(column)).scalar().alias("orphan_keys")))
    return _union(parts)


def publish_all(spark: SparkSession, source_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Rebuild all silver and gold tables in ``store`` and publish them in Spark's catalog, readable as
    ``layer.table``; returns each table, read through its name."""
    ride = RidePipeline(spark, source_dir, store, rebuild=True)
    food = FoodPipeline(spark, read_source(spark, source_dir, "food_messages"), store)
    food.refresh()
    each(ride.silver, RIDE_UNIQUE)
    ride.trips_daily()
    each(ride.history, list(HISTORY_NAMES))
    silver = [*RIDE_UNIQUE, "trips_v2", "orders", "order_items", "delivery_status",
              "restaurant_updates", "customer_actions"]
    names = [*(f"silver.{name}" for name in silver),
             *(f"gold.{name}" for name in [*HISTORY_NAMES.values(), *GOLD])]
    return {name: store.publish(name) for name in names}


def run_publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and publish all tables; returns the rows and columns of each."""
    store = TableStore(use_utc(spark), new_run_dir(spark, "publish_tables"))
    return _union([table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                             F.array(*map(F.lit, table.columns)).alias("column_names"))
                   for name, table in publish_all(spark, source_dir, store).items()])


def run_storage_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and publish all tables twice, removing copies no longer needed after each time; returns
    the rows of each table and the bytes stored for it after both cleanups."""
    store = TableStore(use_utc(spark), new_run_dir(spark, "storage_cleanup"))
    sizes = []
    for _ in range(2):
        tables = publish_all(spark, source_dir, store)
        store.cleanup()
        sizes.append({name: store.stored_bytes(name) for name in tables})
    return _union([table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                             *(F.lit(size[name]).cast("long").alias(column)
                               for column, size in zip(("first_bytes", "second_bytes"), sizes)))
                   for name, table in tables.items()])
