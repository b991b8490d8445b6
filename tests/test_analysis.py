"""Analyses of silver and gold tables on small made-up rows."""

import datetime as dt

from strata.plans import analysis
from strata.plans.ride import TRIP_COLUMNS
from strata.schemas import RIDE_FEEDS
from strata.sources.tables import TableStore

OPEN = dt.datetime(9999, 12, 31)


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def trips(spark, *given):
    """Trip rows from the named columns; the others are NULL."""
    return spark.createDataFrame([tuple(g.get(c) for c in TRIP_COLUMNS) for g in given],
                                 RIDE_FEEDS["trips"])


def test_overlapping_trips_are_busy_time_once_and_split_at_midnight(spark):
    def trip(driver, start, end):
        return {"driver_id": driver, "trip_start_time": start, "trip_end_time": end}

    got = analysis.driver_utilisation_daily(trips(
        spark, trip(1, at(1, 10), at(1, 12)), trip(1, at(1, 10), at(1, 11)),
        trip(1, at(1, 10, 30), at(1, 11, 30)), trip(1, at(1, 11), at(1, 13)),
        trip(2, at(1, 23), at(3)), trip(2, at(4, 5), at(4, 5)), trip(2, at(4, 5), at(4, 4)),
        trip(None, at(1), at(2)), trip(3, None, at(2))))
    assert rows(got) == [(1, dt.date(2026, 3, 1), 4, 21600.0, 10800.0),
                         (2, dt.date(2026, 3, 1), 1, 3600.0, 3600.0),
                         (2, dt.date(2026, 3, 2), 1, 86400.0, 86400.0)]


def test_trips_match_places_without_outer_space_and_case(spark):
    places = spark.createDataFrame([(2, "Old Port"), (1, " old port\n"), (3, "Ärea"), (4, " "),
                                    (None, "Hill")], "location_id long, city string")
    got = analysis.trips_by_start_location(trips(
        spark, {"start_location": "OLD PORT\t", "trip_status": "Completed", "fare_amount": 2.5},
        {"start_location": "old  port", "trip_status": "Completed"}, {"start_location": "äREA"},
        {"start_location": " "}, {"start_location": "hill"}, {}), places)
    assert rows(got) == rows(spark.createDataFrame(
        [(1, " old port\n", 1, 1, 2.5), (2, "Old Port", 0, 0, None), (3, "Ärea", 1, 0, None),
         (4, " ", 0, 0, None), (None, None, 4, 1, None)],
        "a long, b string, c long, d long, e double"))


def test_trips_take_the_versions_valid_at_their_start(spark):
    history = trips(spark, {"trip_id": 1, "customer_id": 7, "trip_start_time": at(5)},
                    {"trip_id": 2, "customer_id": 7, "trip_start_time": at(1)},
                    {"trip_id": 3, "trip_start_time": at(5)}, {"trip_id": 4, "customer_id": 7})
    history = history.selectExpr("*", "'t' scd_id", "timestamp'2026-03-01' valid_from",
                                 "timestamp'9999-12-31' valid_to")
    customers = spark.createDataFrame(
        [("a", 7, "Aford", at(2), at(5)), ("b", 7, "Bford", at(5), OPEN), ("c", None, "Cford", at(1), OPEN)],
        "scd_id string, customer_id long, city string, valid_from timestamp, valid_to timestamp")
    nobody = customers.where("false")
    got = analysis.trips_with_dimensions(
        history, customers, nobody.selectExpr("*", "customer_id driver_id", "0D driver_rating"),
        nobody.selectExpr("*", "customer_id vehicle_id", "'' vehicle_type"))
    assert rows(got.select("trip_id", "customer_scd_id", "customer_city", "driver_rating")) == [
        (1, "b", "Bford", None), (2, None, None, None), (3, None, None, None), (4, None, None, None)]


def test_second_trip_repair_finds_nothing(spark, small):
    ride = analysis.RidePipeline.for_job(spark, small, "test_backfill")
    before = ride.trips_daily()
    changes = analysis.backfill_trips(ride)
    after = ride.store.read("silver.trips_v2")
    assert changes.count() > 0
    assert after.count() == before.count() + changes.where("change = 'added'").count()
    assert analysis.backfill_trips(ride).count() == 0


def test_delivery_durations_have_exact_percentiles_of_their_day(spark):
    events = [(f"o{k}", status, at(1, hour)) for k, end in enumerate([3, 2, 5, 4])
              for status, hour in (("PLACED", 1), ("PLACED", 2), ("DELIVERED", end), ("DELIVERED", 0))]
    events += [("late", "PLACED", at(1, 9)), ("odd", "DELIVERED", at(1)), (None, "PLACED", at(1)),
               ("o0", "DELIVERED", None)]
    got = analysis.order_delivery_durations(
        spark.createDataFrame(events, "order_id string, status string, status_timestamp timestamp"))
    found = {r.order_id: (r.duration_seconds, r.median_seconds, r.p95_seconds) for r in got.collect()}
    assert found == {"o0": (7200, 7200, 14400), "o1": (3600, 7200, 14400), "o2": (14400, 7200, 14400),
                     "o3": (10800, 7200, 14400), "late": (None, 7200, 14400), "odd": (None, None, None)}


def test_scorecard_counts_copies_once_and_actions_per_restaurant(spark):
    orders = spark.createDataFrame(
        [("o1", "r1", 10.0), ("o1", "r1", 10.0), ("o1", "r2", 5.0), ("o2", "r1", None), (None, "r3", 1.0),
         ("o3", None, 1.0)], "order_id string, restaurant_id string, total_amount double")
    actions = spark.createDataFrame(
        [("o1", "RATING", 4), ("o1", "RATING", 4), ("o1", "RATING", 9), ("o2", "COMPLAINT", 1),
         ("o9", "COMPLAINT", 1)], "order_id string, action_type string, food_rating int")
    names = spark.createDataFrame([("r1", "One", 4.5), ("r4", "Four", None)],
                                  "restaurant_id string, restaurant_name string, rating double")
    assert rows(analysis.restaurant_scorecard(orders, actions, names)) == [
        ("r1", "One", 4.5, 2, 10.0, 2, 2.5, 1, 0), ("r2", None, None, 1, 5.0, 1, 4.0, 0, 0),
        ("r4", "Four", None, 0, None, 0, None, 0, 0)]


def test_published_name_follows_the_newest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for rows_now in (3, 5):
        store.overwrite(spark.range(rows_now), "trial_layer.numbers")
        store.publish("trial_layer.numbers")
        assert spark.table("trial_layer.numbers").count() == rows_now
    spark.sql("DROP VIEW trial_layer.numbers")
    spark.sql("DROP DATABASE trial_layer")
