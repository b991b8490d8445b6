"""Food jobs equal a plain-Python reading of the same messages."""


import pytest

from strata.plans import food
from tests import brute_food


@pytest.fixture(scope="module")
def messages(spark, folder):
    return [r.asDict() for r in
            spark.read.parquet(f"{folder}/food_messages.parquet").collect()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


def _check(df, expected):
    got = [r.asDict() for r in df.collect()]
    cols = df.columns
    assert _bag(got, cols) == _bag(expected, cols)


def test_orders_silver(spark, folder, messages):
    _check(food.run_orders_silver(spark, folder), brute_food.orders_silver(messages))


def test_restaurant_updates_and_dimension(spark, folder, messages):
    updates = brute_food.restaurant_updates_silver(messages)
    _check(food.run_restaurant_updates_silver(spark, folder), updates)
    _check(food.run_dim_restaurant(spark, folder), brute_food.dim_restaurant(updates))


def test_delivery_status_silver(spark, folder, messages):
    _check(food.run_delivery_status_silver(spark, folder),
           brute_food.delivery_status_silver(messages))


def test_customer_actions_silver(spark, folder, messages):
    _check(food.run_customer_actions_silver(spark, folder),
           brute_food.customer_actions_silver(messages))


def test_order_totals(spark, folder, messages):
    _check(food.run_order_totals(spark, folder),
           brute_food.order_totals(brute_food.orders_silver(messages)))


def test_unparseable_messages(spark, folder, messages):
    _check(food.run_unparseable_messages(spark, folder), brute_food.unreadable(messages))


def test_duplicate_messages(spark, folder, messages):
    _check(food.run_duplicate_messages(spark, folder), brute_food.duplicates(messages))


def test_topic_landing_decodes_and_skips_nulls(spark, folder, messages):
    want = [dict(raw_table=food.FOOD_RAW_TABLES[m["topic"]],
                 value=brute_food.text_of(m["value"]))
            for m in messages if m["value"] is not None]
    _check(food.run_topic_landing(spark, folder), want)


@pytest.fixture(scope="module")
def orders(messages):
    return brute_food.orders_silver(messages)


@pytest.fixture(scope="module")
def status(messages):
    return brute_food.delivery_status_silver(messages)


def test_daily_orders_by_city(spark, folder, orders):
    _check(food.run_daily_orders_by_city(spark, folder), brute_food.daily_orders_by_city(orders))


def test_delivery_status_funnel(spark, folder, status):
    _check(food.run_delivery_status_funnel(spark, folder),
           brute_food.delivery_status_funnel(status))


def test_complaints_by_category(spark, folder, messages):
    _check(food.run_complaints_by_category(spark, folder),
           brute_food.complaints_by_category(brute_food.customer_actions_silver(messages)))


def test_order_total_mismatch(spark, folder, orders):
    _check(food.run_order_total_mismatch(spark, folder), brute_food.order_total_mismatch(orders))


def test_orders_missing_lines(spark, folder, orders):
    _check(food.run_orders_missing_lines(spark, folder), brute_food.orders_missing_lines(orders))


def test_order_latest_delivery_status(spark, folder, status):
    _check(food.run_order_latest_delivery_status(spark, folder),
           brute_food.order_latest_delivery_status(status))


def test_topic_quality_report(spark, folder, messages):
    _check(food.run_topic_quality_report(spark, folder), brute_food.topic_quality(messages))


def test_dim_customers_and_facts(spark, folder, orders, status):
    _check(food.run_dim_customers(spark, folder),
           [dict(t) for t in {tuple((c, o[c]) for c in ("customer_id", "delivery_city",
                                                         "delivery_zip")) for o in orders}])
    _check(food.run_fact_delivery_status(spark, folder), status)
    lines = [dict(order_id=o["order_id"], item_id=it[0], item_name=it[1], price=it[3],
                  quantity=it[2], total=it[4], order_timestamp=o["order_timestamp"])
             for o in orders for it in (o["items"] or [])]
    _check(food.run_fact_order_items(spark, folder), lines)


def test_published_messages_read_back_as_the_dimension(spark, folder):
    from pyspark.sql import functions as F

    from strata.schemas import FOOD_PAYLOADS

    from strata.functions.time import parse_iso_local

    msgs = food.run_restaurant_update_publish(spark, folder)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    dim = food.run_dim_restaurant(spark, folder)
    cols = list(food.DIM_RESTAURANT_COLUMNS)
    schema = ", ".join(f"{f.name} {'string' if f.name == 'update_timestamp' else f.dataType.simpleString()}"
                       for f in dim.schema.fields)
    back = msgs.select(F.from_json("value", schema).alias("m")).select("m.*") \
        .withColumn("update_timestamp", parse_iso_local("update_timestamp"))
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, dim.select(*cols).collect()), key=repr)
    assert set(cols) - {"update_timestamp"} <= set(FOOD_PAYLOADS["restaurant-updates"].fieldNames())


def test_open_restaurants_view_follows_rebuilds(spark, folder, tmp_path):
    from strata.sources.tables import TableStore, read_source

    messages = read_source(spark, folder, "food_messages")
    early = messages.where("kafka_ts < timestamp'2026-04-01 00:00:00'")
    first = food.FoodPipeline(spark, early, TableStore(spark, str(tmp_path / "a")))
    view = first.open_restaurants()
    assert view.count() == first.gold("dim_restaurant").where("is_accepting_orders").count()
    rebuilt = food.FoodPipeline(spark, messages, TableStore(spark, str(tmp_path / "b")))
    dim = rebuilt.gold("dim_restaurant")
    want = sorted(r[0] for r in dim.where("is_accepting_orders = true")
                  .select("restaurant_id").collect())
    assert sorted(r[0] for r in spark.table("open_restaurants").select("restaurant_id")
                  .collect()) == want


def test_approximate_counts_within_five_percent(spark, folder):
    from strata.plans import checks

    est = {r["source"]: r for r in checks.run_feed_distinct_keys_approx(spark, folder).collect()}
    assert set(est) == {"customers", "drivers", "vehicles", "locations", "trips", "payments",
                        "orders", "delivery_status", "restaurant-updates", "customer-actions"}
    log = spark.read.parquet(f"{folder}/ride_trip_log.parquet")
    exact = log.where("trip_id is not null").select("trip_id").distinct().count()
    assert abs(est["trips"]["approx_keys"] - exact) <= 0.05 * exact
    assert est["trips"]["exact_rows"] == log.count()
    from pyspark.sql import functions as F

    daily = food.run_daily_active_customers_approx(spark, folder)
    exact_daily = (food.run_fact_orders(spark, folder).where("order_timestamp is not null")
                   .groupBy(F.to_date("order_timestamp").alias("order_date"))
                   .agg(F.count_distinct("customer_id").alias("exact")))
    for r in daily.join(exact_daily, "order_date").collect():
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_restaurant_update_latency(spark, folder, messages):
    want = {}
    for m in messages:
        if m["topic"] != "restaurant-updates" or m["value"] is None:
            continue
        p = brute_food.parse(brute_food.text_of(m["value"]), "restaurant-updates")
        t = brute_food.iso_time(p["timestamp"])
        if p["restaurant_id"] is None or t is None:
            continue
        d = (m["kafka_ts"] - t).total_seconds()
        want.setdefault(p["restaurant_id"], []).append(d)
    got = {r["restaurant_id"]: r for r in food.run_restaurant_update_latency(spark, folder)
           .collect()}
    assert set(got) == set(want)
    for rid, ds in want.items():
        r = got[rid]
        assert r["updates"] == len(ds)
        assert r["late_updates"] == sum(d > 3600 for d in ds)
        assert abs(r["max_delay_seconds"] - max(ds)) < 1e-6
        assert min(ds) - 1e-6 <= r["median_delay_seconds"] <= max(ds) + 1e-6


def test_messages_are_read_strictly(spark):
    """Made-up messages: wrong types give NULL fields, anything but one object is unreadable."""
    from strata.sources.topics import unreadable_reason

    fields = {'{"order_id":"a","city":"b","total_amount":2.5}': ("a", "b", 2.5),
              '{"order_id":5,"city":true,"total_amount":"NaN"}': (None, None, None),
              '{"order_id":{"x":1},"city":"b","total_amount":"7"}': (None, "b", None)}
    bad = ['{"order_id":"a"} more', '{"order_id":"a"},{"order_id":"b"}', "{'order_id':'a'}",
           '{"order_id":NaN}', '[{"order_id":"a"}]', "5", "null", "", '{"order_id":"a"']
    raw = spark.createDataFrame([(t,) for t in [*fields, *bad]], "value string")
    rows = food.orders_silver(raw).select("order_id", "city", "total_amount").collect()
    assert [tuple(r) for r in rows] == [*fields.values(), *[(None, None, None)] * len(bad)]
    reasons = raw.select(unreadable_reason(raw.value.cast("binary"))).collect()
    assert [r[0] for r in reasons] == [None] * len(fields) + ["not_json"] * len(bad)


def test_landing_without_messages(spark, tmp_path):
    spark.createDataFrame([], "topic string, kafka_partition int, kafka_offset bigint, "
                              "kafka_ts timestamp, key binary, value binary") \
        .write.parquet(f"{tmp_path}/food_messages.parquet")
    assert food.run_topic_landing(spark, str(tmp_path)).count() == 0
