"""Strict reading of messages, field drift, late deliveries and reports over parsed messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.functions.json import is_json_object, parse_json
from strata.functions.time import parse_iso_local
from strata.plans import drift, food, ride
from strata.streaming import deliveries
from tests import brute_food


@pytest.fixture(scope="module")
def messages(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/food_messages.parquet").collect()]


def bag(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def check(df, expected):
    assert bag(df.collect(), df.columns) == bag(expected, df.columns)


def test_text_after_an_object_is_not_json(spark):
    # Made-up texts that close the object and go on.
    texts = ['{"a":"x"}] junk', '{"a":"x"}]', '{"a":"x"},{"a":"y"}', '{"a":"x"} {', ' {"a":"x"} ', "{}", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(is_json_object("v")).collect()] == [False] * 4 + [True, True, False, None]
    assert [r.m and r.m.a for r in df.select(parse_json("v", "a string").alias("m")).collect()] == [None] * 4 + ["x"] + [None] * 3


def test_time_before_a_line_break_is_none(spark):
    df = spark.createDataFrame([("2026-03-01T00:00:00\n",), ("2026-03-01T00:00:00",)], "s string")
    assert [r[0] for r in df.select(parse_iso_local("s")).collect()] == [None, dt.datetime(2026, 3, 1)]


def test_amounts_too_large_to_compare_differ(spark):
    items = "items array<struct<item_id: string, name: string, quantity: int, price: double, total: double>>"
    orders = spark.createDataFrame(
        [("a", [("1", "x", 1, 10.0, 10.0)], 1e25, 0.5, 0.0, 10.5), ("b", [("1", "x", 1, 10.0, 10.0)], 10.0, 0.5, 0.0, 10.5)],
        f"order_id string, {items}, subtotal double, taxes double, delivery_fee double, total_amount double")
    assert [r.order_id for r in food.order_total_mismatch(orders).collect()] == ["a"]
    trips = spark.createDataFrame([(1, "Completed", 1e15), (2, "Completed", 1e25), (3, "Completed", 2.0)],
                                  "trip_id long, trip_status string, fare_amount double")
    paid = trips.select("trip_id", F.lit("Success").alias("payment_status"), F.col("fare_amount").alias("amount"))
    assert {r.trip_id: r.state for r in ride.trip_payment_reconciliation(trips, paid).collect()} == {
        1: "ok", 2: "amount_mismatch", 3: "ok"}


def test_fields_of_one_message():
    text = '{"a": {"b.c": [1, [true, null], {"D": "x"}]}, "a": 2, "e": [], "n": ' + "9" * 5000 + "}"
    assert drift.found_fields(text) == {
        ("a", "object"), ("a.b.c", "array"), ("a.b.c[]", "number"), ("a.b.c[]", "array"), ("a.b.c[][]", "boolean"),
        ("a.b.c[][]", "null"), ("a.b.c[]", "object"), ("a.b.c[].D", "string"), ("a", "number"), ("e", "array"), ("n", "number")}


def test_drift_counts_messages(spark, folder, messages):
    bad = {(m["topic"], m["kafka_partition"], m["kafka_offset"]) for m in brute_food.unreadable(messages)}
    readable = [(m["topic"], json.loads(m["value"])) for m in messages
                if (m["topic"], m["kafka_partition"], m["kafka_offset"]) not in bad]
    found = {(r.topic, r.field_path, r.json_type): (r.messages, r.declared) for r in drift.run_field_drift(spark, folder).collect()}
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    top = {}
    for topic, message in readable:
        for name, value in message.items():
            key = (topic, name, kinds[type(value)])
            top[key] = top.get(key, 0) + 1
    assert {key: n for key, (n, _) in found.items() if not set(".[") & set(key[1])} == top
    prices = sum(any("price" in item for item in m.get("items") or []) for topic, m in readable if topic == "orders")
    assert found[("orders", "items[].price", "number")] == (prices, True)
    assert all(declared for (_, path, kind), (_, declared) in found.items() if path == "order_id" and kind in ("string", "null"))


def late(status):
    """Late orders by their definition, from parsed status events."""
    events = {}
    for r in status:
        if r["order_id"] is not None and r["status_timestamp"] is not None:
            events.setdefault(r["order_id"], []).append(r)
    now = max(r["status_timestamp"] for rows in events.values() for r in rows)
    out = []
    for order_id, rows in events.items():
        placed = [(r["status_timestamp"], r["estimated_delivery_minutes"]) for r in rows
                  if r["status"] == "PLACED" and r["estimated_delivery_minutes"] is not None]
        if placed:
            at, minutes = min(placed)
            promised = at + dt.timedelta(minutes=minutes)
            delivered = min((r["status_timestamp"] for r in rows if r["status"] == "DELIVERED" and r["status_timestamp"] >= at), default=None)
            if promised < now and (delivered is None or delivered > promised):
                out.append(dict(order_id=order_id, promised_at=promised, delivered_at=delivered))
    return out


def test_late_orders(spark, folder, messages):
    status = brute_food.delivery_status_silver(messages)
    df = deliveries.late_orders(deliveries.order_progress(food.run_delivery_status_silver(spark, folder)))
    assert late(status)
    check(df, late(status))


def test_timeline_lines_and_actions(spark, folder, messages):
    status, actions = brute_food.delivery_status_silver(messages), brute_food.customer_actions_silver(messages)
    events = [dict(order_id=r["order_id"], event_time=r[f"{kind}_timestamp"], source=source, event=r[name])
              for rows, kind, source, name in ((status, "status", "delivery_status", "status"),
                                               (actions, "action", "customer_action", "action_type"))
              for r in rows if r["order_id"] is not None]
    check(food.run_order_event_timeline(spark, folder), events)
    check(food.run_fact_customer_actions(spark, folder), actions)
    lines = [dict(o, item_id=it[0], item_name=it[1], quantity=it[2], price=it[3], item_total=it[4])
             for o in brute_food.orders_silver(messages) for it in (o["items"] or [])]
    check(food.run_order_items_silver(spark, folder), lines)
