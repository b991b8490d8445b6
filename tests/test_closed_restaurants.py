"""Orders at closed restaurants against their definition, whatever the order in which messages come."""

import json

from pyspark.sql import functions as F

from strata.session import new_run_dir
from strata.sources.tables import TableStore
from strata.streaming.closed_restaurants import ClosedRestaurantOrders
from tests import brute_food


def closed_orders(messages):
    updates = {}
    for r in brute_food.restaurant_updates_silver(messages):
        if None not in (r["restaurant_id"], r["update_timestamp"], r["is_accepting_orders"]):
            said = updates.setdefault(r["restaurant_id"], {})
            at = r["update_timestamp"]
            said[at] = said.get(at, False) or r["is_accepting_orders"]
    found = set()
    for r in brute_food.orders_silver(messages):
        if None not in (r["order_id"], r["restaurant_id"], r["order_timestamp"]):
            said = updates.get(r["restaurant_id"], {})
            last = max((at for at in said if at <= r["order_timestamp"]), default=None)
            if last is not None and not said[last]:
                found.add((r["order_id"], r["restaurant_id"], r["order_timestamp"], last))
    return found


def keeper(spark, name):
    return ClosedRestaurantOrders(TableStore(spark, new_run_dir(spark, name)), buckets=4)


def test_stored_messages_in_any_order(spark, folder):
    messages = spark.read.parquet(f"{folder}/food_messages.parquet")
    closed = keeper(spark, "test_closed")
    assert closed.result().count() == 0
    for part in (1, 0, 1):  # the later half first, and once more at the end
        closed.take(messages.where(F.pmod(F.xxhash64("value"), F.lit(2)) == part), part)
    found = [tuple(r) for r in closed.result().collect()]
    want = closed_orders([r.asDict() for r in messages.collect()])
    assert want and len(found) == len(want) and set(found) == want


def test_late_updates_add_and_remove_orders(spark):
    # Made-up messages.
    def order(order_id, time):
        return "orders", json.dumps({"order_id": order_id, "restaurant_id": "r", "timestamp": f"2024-05-{time}:00"})

    def update(time, is_open):
        return "restaurant-updates", json.dumps({"restaurant_id": "r", "is_accepting_orders": is_open,
                                                 "timestamp": f"2024-05-{time}:00"})

    closed = keeper(spark, "test_late_updates")
    steps = [([order("a", "01T09:00"), order("b", "03T09:00"), order("b", "03T09:00")], ""),
             ([update("01T10:00", False)], "b"), ([update("01T09:00", False)], "ab"),
             ([update("03T08:59", True)], "a"), ([update("03T09:00", False), order("c", "04T00:00")], "abc"),
             ([update("03T09:00", True)], "a"), ([], "a")]
    for run, (rows, want) in enumerate(steps):
        closed.take(spark.createDataFrame(rows, "topic string, value string").withColumn("value", F.encode("value", "utf-8")), run)
        assert "".join(sorted(r.order_id for r in closed.result().collect())) == want
