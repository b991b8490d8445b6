"""Analyses over the silver and gold tables of both pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import exact_sum
from strata.operators.dedup import latest_per_key
from strata.operators.history import current_versions
from strata.operators.merge import upsert_by_key
from strata.plans.food import FoodPipeline
from strata.plans.parallel import each
from strata.plans.ride import TRIP_COLUMNS, RidePipeline
from strata.schemas import CDC

# -- rides ------------------------------------------------------------------------


def driver_utilisation_daily(trips: DataFrame) -> DataFrame:
    """Seconds booked and seconds busy per driver and UTC day.

    Trips are split at midnight.  Booked time adds up all trips; busy time counts
    overlaps once: each trip adds what lies after the latest end before it."""
    start, end = F.col("trip_start_time"), F.col("trip_end_time")
    day = F.col("trip_date")
    parts = (trips.where(F.col("driver_id").isNotNull() & (end > start))
             .withColumn("trip_date", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
             .select("driver_id", "trip_date",
                     F.unix_micros(F.greatest(start, day.cast("timestamp"))).alias("begin"),
                     F.unix_micros(F.least(end, F.date_add(day, 1).cast("timestamp"))).alias("end"))
             .where("begin < end"))
    starts = parts.groupBy("driver_id", "trip_date", "begin").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("end") - F.col("begin")).alias("booked"))
    earlier = (Window.partitionBy("driver_id", "trip_date").orderBy("begin")
               .rowsBetween(Window.unboundedPreceding, -1))
    free_from = F.greatest("begin", F.coalesce(F.max("end").over(earlier), "begin"))
    return (starts.withColumn("busy", F.greatest(F.lit(0), F.col("end") - free_from))
            .groupBy("driver_id", "trip_date")
            .agg(F.sum("trips").alias("trips"), (F.sum("booked") / 1e6).alias("booked_seconds"),
                 (F.sum("busy") / 1e6).alias("busy_seconds")))


def _place(name: str) -> Column:
    """A typed place name without outer white space and letter case; NULL if blank."""
    return F.nullif(F.lower(F.btrim(F.col(name), F.lit(" \t\n\r\x0b\f"))), F.lit(""))


def trips_by_start_location(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and completed fares per location, matched by the start location's name.

    Of locations with one name, the smallest id takes the trips.  Trips that match
    none are counted in a row without a location."""
    known = locations.where(F.col("location_id").isNotNull())
    names = (known.groupBy(_place("city").alias("place")).agg(F.min("location_id").alias("location_id"))
             .where(F.col("place").isNotNull()))
    done = F.col("trip_status") == "Completed"
    counts = (trips.select(_place("start_location").alias("place"), "trip_status", "fare_amount")
              .join(names, "place", "left").groupBy("location_id")
              .agg(F.count(F.lit(1)).alias("trips"), F.count_if(done).alias("completed"),
                   exact_sum(F.when(done, F.col("fare_amount"))).alias("fare")))
    return (known.select("location_id", F.col("city").alias("location_name"))
            .join(counts, "location_id", "full_outer")
            .select("location_id", "location_name", F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce("completed", F.lit(0)).alias("completed"), "fare"))


def trips_with_dimensions(trips: DataFrame, customers: DataFrame, drivers: DataFrame,
                          vehicles: DataFrame) -> DataFrame:
    """Each current trip with the customer, driver and vehicle versions valid at its start.

    All four inputs are histories.  A dimension's columns are NULL where no version
    was valid then."""
    out = current_versions(trips).select("trip_id", "trip_start_time", "trip_status", "fare_amount",
                                         "customer_id", "driver_id", "vehicle_id")
    start = F.col("trip_start_time")
    for role, versions, source, name in (("customer", customers, "city", "customer_city"),
                                         ("driver", drivers, "driver_rating", "driver_rating"),
                                         ("vehicle", vehicles, "vehicle_type", "vehicle_type")):
        valid = versions.select(F.col(f"{role}_id").alias("__id"), "valid_from", "valid_to",
                                F.col("scd_id").alias(f"{role}_scd_id"), F.col(source).alias(name))
        fits = ((F.col(f"{role}_id") == F.col("__id"))
                & (F.col("valid_from") <= start) & (start < F.col("valid_to")))
        out = out.join(valid, fits, "left").drop("__id", "valid_from", "valid_to")
    return out.drop("customer_id", "driver_id", "vehicle_id")


def trip_repairs(trips: DataFrame, log: DataFrame) -> DataFrame:
    """Trips whose newest row in the whole log is not what the trip table holds.

    Returns the rows before (``old``, NULL for missing trips) and after (``new``)."""
    newest = latest_per_key(log.select(*TRIP_COLUMNS).where(F.col("trip_id").isNotNull()),
                            ["trip_id"], CDC)
    old = trips.select("trip_id", F.struct(*TRIP_COLUMNS).alias("old"))
    return (newest.select("trip_id", F.struct(*TRIP_COLUMNS).alias("new"))
            .join(old, "trip_id", "left").where(~F.col("old").eqNullSafe(F.col("new"))))


def backfill_trips(ride: RidePipeline) -> DataFrame:
    """Repair the silver trip table from the whole log and list the trips changed."""
    trips = ride.trips_daily()
    repairs = ride.store.overwrite(trip_repairs(trips, ride.log("trips")), "quality.trip_repairs")
    ride.store.overwrite(upsert_by_key(trips, repairs.select("new.*"), ["trip_id"]), "silver.trips_v2")
    sides = [F.col(f"{side}.{column}").alias(f"{side}_{name}")
             for column, name in ((CDC, "time"), ("trip_status", "status"), ("fare_amount", "fare"))
             for side in ("old", "new")]
    change = F.when(F.col("old").isNull(), "added").otherwise("replaced")
    return repairs.select("trip_id", change.alias("change"), *sides)


# -- meals ------------------------------------------------------------------------


def order_delivery_durations(status: DataFrame) -> DataFrame:
    """Time from placed to delivered per order, with its day's median and 95th percentile.

    The percentiles are exact: durations of a day are counted per value, and running
    counts in order of duration tell where each share of the day is reached."""
    events = status.where(F.col("order_id").isNotNull())
    placed = events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "PLACED", F.col("status_timestamp"))).alias("placed_at"))
    delivered = (events.where(F.col("status") == "DELIVERED").join(placed, "order_id")
                 .where(F.col("status_timestamp") >= F.col("placed_at"))
                 .groupBy("order_id").agg(F.min("status_timestamp").alias("delivered_at")))
    micros = F.unix_micros("delivered_at") - F.unix_micros("placed_at")
    orders = (placed.join(delivered, "order_id", "left")
              .withColumn("duration_seconds", micros / 1e6)
              .withColumn("placed_date", F.to_date("placed_at")))
    values = (orders.where(F.col("duration_seconds").isNotNull())
              .groupBy("placed_date", "duration_seconds").agg(F.count(F.lit(1)).alias("n")))
    days = values.groupBy("placed_date").agg(F.sum("n").alias("day_orders"))
    so_far = F.sum("n").over(Window.partitionBy("placed_date").orderBy("duration_seconds"))

    def reached(percent: int) -> Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("day_orders"),
                            F.col("duration_seconds")))

    shares = (values.withColumn("so_far", so_far).join(days, "placed_date").groupBy("placed_date")
              .agg(reached(50).alias("median_seconds"), reached(95).alias("p95_seconds")))
    return orders.join(shares, "placed_date", "left").select(
        "order_id", "placed_at", "delivered_at", "duration_seconds", "placed_date", "median_seconds",
        "p95_seconds")


def restaurant_scorecard(orders: DataFrame, actions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders, revenue, food ratings, complaints and cancellations per restaurant.

    Redelivered copies count once.  An action counts for each restaurant that has its order."""
    orders = orders.where(F.col("order_id").isNotNull() & F.col("restaurant_id").isNotNull()).distinct()
    sales = orders.groupBy("restaurant_id").agg(F.count_distinct("order_id").alias("orders"),
                                                exact_sum("total_amount").alias("revenue"))
    rated = F.when(F.col("food_rating").between(1, 5), F.col("food_rating"))

    def orders_with(action: str) -> Column:
        return F.count_distinct(F.when(F.col("action_type") == action, F.col("order_id")))

    feedback = (actions.where(F.col("order_id").isNotNull()).distinct()
                .select("order_id", "action_type", "food_rating")
                .join(orders.select("order_id", "restaurant_id").distinct(), "order_id")
                .groupBy("restaurant_id")
                .agg(F.count(rated).alias("food_ratings"), F.avg(rated).alias("avg_food_rating"),
                     orders_with("COMPLAINT").alias("complaints"),
                     orders_with("CANCELLATION").alias("cancellations")))
    names = (restaurants.where(F.col("restaurant_id").isNotNull())
             .select("restaurant_id", "restaurant_name", "rating"))
    counts = ("orders", "food_ratings", "complaints", "cancellations")
    return (names.join(sales, "restaurant_id", "full_outer").join(feedback, "restaurant_id", "left")
            .fillna(0, list(counts))
            .select("restaurant_id", "restaurant_name", "rating", "orders", "revenue", "food_ratings",
                    "avg_food_rating", "complaints", "cancellations"))


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------------


def run_driver_utilisation_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return driver_utilisation_daily(
        RidePipeline.for_job(spark, source_dir, "driver_utilisation_daily").trips_daily())


def run_trips_by_start_location(spark: SparkSession, source_dir: str) -> DataFrame:
    ride = RidePipeline.for_job(spark, source_dir, "trips_by_start_location")
    return trips_by_start_location(ride.trips_daily(), ride.silver("locations"))


def run_trips_with_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    ride = RidePipeline.for_job(spark, source_dir, "trips_with_dimensions")
    return trips_with_dimensions(*each(ride.history, ["trips", "customers", "drivers", "vehicles"]))


def run_trips_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill_trips(RidePipeline.for_job(spark, source_dir, "trips_backfill"))


def run_order_delivery_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    food = FoodPipeline.from_folder(spark, source_dir, "order_delivery_durations")
    return order_delivery_durations(food.silver("delivery_status"))


def run_restaurant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    food = FoodPipeline.from_folder(spark, source_dir, "restaurant_scorecard")
    food.silver("orders")
    return restaurant_scorecard(*each(food.gold, ["fact_orders", "fact_customer_actions",
                                                  "dim_restaurant"]))


# -- customers over weeks, dishes in bundles ---------------------------------------

def rider_retention(trips: DataFrame) -> DataFrame:
    """Per week in which customers first completed a ride: how many of them rode again so many weeks later.

    Weeks start on Monday (UTC).  Each customer counts once a week, so one with very many trips is
    reduced before rows move; the grid of weeks is bounded by the calendar."""
    ridden = (trips.where(F.col("customer_id").isNotNull() & F.col("trip_start_time").isNotNull()
                          & (F.col("trip_status") == "Completed"))
              .select("customer_id", F.to_date(F.date_trunc("week", "trip_start_time")).alias("week")).distinct())
    first = Window.partitionBy("customer_id")
    active = (ridden.withColumn("cohort_week", F.min("week").over(first))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active")))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("customers"))
    weeks = F.sequence("cohort_week", ridden.agg(F.max("week")).scalar(), F.expr("interval 7 days"))
    return (cohorts.select("cohort_week", "customers", F.explode(weeks).alias("week"))
            .join(active, ["cohort_week", "week"], "left")
            .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "customers",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"))
            .withColumn("share", F.col("active") / F.col("customers")))


def dishes_ordered_together(lines: DataFrame) -> DataFrame:
    """Pairs of dishes that some order holds both of, and how much more often than by chance (``lift``).

    Dishes are names in lower case without white space around them; an order holds each once."""
    dish = F.lower(F.regexp_replace("item_name", r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))
    held = lines.select("order_id", dish.alias("dish")).where("order_id is not null and dish != ''").distinct()
    orders = held.groupBy("dish").agg(F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.count_distinct("order_id")).scalar()
    pairs = (held.withColumnRenamed("dish", "dish_a").join(held.withColumnRenamed("dish", "dish_b"), "order_id")
             .where("dish_a < dish_b").groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("dish").alias(f"dish_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"dish_{side}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("dish_a", "dish_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def run_rider_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return rider_retention(RidePipeline.for_job(spark, source_dir, "rider_retention").trips_daily())


def run_dishes_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return dishes_ordered_together(FoodPipeline.from_folder(spark, source_dir, "dishes_together").gold("fact_order_items"))
