"""Golden cases, properties and plan shapes of the operators, on small made-up rows."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.json import is_json_object, parse_json
from strata.functions.text import digits_only, full_name, online_payment_status
from strata.functions.time import parse_iso_local
from strata.operators.dedup import latest_per_key
from strata.operators.history import (
    broken_intervals, replay_history, snapshot_advance, snapshot_initial,
)
from strata.operators.merge import after_high_water, upsert_by_key, upsert_if_newer
from strata.operators.nested import explode_items
from strata.operators.orders import order_totals
from strata.operators.quality import duplicate_keys, null_count


def T(n):
    """Small integers stand for times."""
    return None if n is None else dt.datetime(2026, 3, 1) + dt.timedelta(hours=n)


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_upsert_if_newer_golden(spark):
    target = _df(spark, [(1, "a", T(10)), (2, "b", T(10)), (3, "c", T(10)), (4, "d", T(10)),
                         (5, "e", None), (7, "g", T(10)), (None, "n", T(10))],
                 "k bigint, v string, t timestamp")
    source = _df(spark, [(1, "A", T(11)), (2, "B", T(10)), (3, "C", T(9)), (5, "E", T(11)),
                         (6, "F", T(9)), (7, "G", None), (None, "N", T(11))],
                 "k bigint, v string, t timestamp")
    got = sorted(map(tuple, upsert_if_newer(target, source, ["k"], "t").collect()), key=repr)
    want = sorted([(1, "A", T(11)), (2, "B", T(10)), (3, "c", T(10)), (4, "d", T(10)),
                   (5, "e", None), (6, "F", T(9)), (7, "g", T(10)), (None, "n", T(10)),
                   (None, "N", T(11))], key=repr)
    assert got == want


def test_upsert_by_key_replaces_and_inserts(spark):
    target = _df(spark, [(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    source = _df(spark, [(2, "B"), (3, "C"), (None, "N")], "k bigint, v string")
    got = sorted(map(tuple, upsert_by_key(target, source, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "N")], key=repr)


def test_history_golden(spark):
    schema = "k bigint, v string, t timestamp"
    run1 = _df(spark, [(1, "a", T(10)), (2, "b", T(10)), (3, "c", T(10)), (4, "d", T(10)),
                       (5, "e", T(10))], schema)
    run2 = _df(spark, [(1, "A", T(12)), (2, "B", T(10)), (3, "C", T(9)), (5, "e", T(12)),
                       (6, "f", T(9))], schema)
    h = snapshot_advance(snapshot_initial(run1, "k", "t"), run2, "k", "t")
    end = dt.datetime(9999, 12, 31)
    got = sorted((r.k, r.v, r.valid_from, r.valid_to) for r in h.collect())
    assert got == [(1, "A", T(12), end), (1, "a", T(10), T(12)), (2, "b", T(10), end),
                   (3, "c", T(10), end), (4, "d", T(10), end), (5, "e", T(10), T(12)),
                   (5, "e", T(12), end), (6, "f", T(9), end)]
    assert broken_intervals(h, "k").where("bad").count() == 0


def test_replay_equals_stepwise_snapshots(spark):
    schema = "k bigint, v string, t timestamp, d date"
    day = [dt.date(2026, 3, i) for i in (1, 2, 3)]
    rows = [(1, "a", T(10), day[0]), (1, "A", T(12), day[1]), (1, "x", T(11), day[2]),
            (2, "b", T(10), day[0]), (2, "B", T(10), day[1]), (3, "c", None, day[0]),
            (3, "c2", T(5), day[2]), (None, "n", T(1), day[0])]
    changes = _df(spark, rows, schema)
    replayed = replay_history(changes, "k", "t", "d").drop("d")
    h = None
    for i in range(3):
        seen = changes.where(F.col("d") <= day[i]).drop("d")
        current = latest_per_key(seen, ["k"], "t")
        h = snapshot_initial(current, "k", "t") if h is None else \
            snapshot_advance(h, current, "k", "t")
    cols = ["k", "v", "t", "scd_id", "valid_from", "valid_to"]
    assert sorted(map(tuple, replayed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, h.select(*cols).collect()), key=repr)


def test_latest_per_key_separates_concatenation_collisions(spark):
    df = _df(spark, [(1, 23, T(1)), (12, 3, T(2)), (1, None, T(1)), (1, None, None),
                     (1, None, T(2))], "a bigint, b bigint, t timestamp")
    got = sorted(map(tuple, latest_per_key(df, ["a", "b"], "t").collect()), key=repr)
    assert got == sorted([(1, 23, T(1)), (12, 3, T(2)), (1, None, T(2))], key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 4) | st.none(),
                          st.sampled_from(["x", "y", None])), max_size=12))
def test_latest_per_key_is_idempotent_and_order_free(spark, rows):
    data = [(k, T(t), v) for k, t, v in rows]
    schema = "k bigint, t timestamp, v string"
    once = latest_per_key(_df(spark, data, schema), ["k"], "t")
    twice = latest_per_key(once, ["k"], "t")
    rev = latest_per_key(_df(spark, list(reversed(data)), schema), ["k"], "t")
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, rev.collect()), key=repr)


def test_high_water_filter(spark):
    target = _df(spark, [(1, T(10))], "k bigint, t timestamp")
    source = _df(spark, [(1, T(9)), (2, T(10)), (3, T(11)), (4, None)], "k bigint, t timestamp")
    assert [r.k for r in after_high_water(source, target, "t").collect()] == [3]
    empty = target.where("false")
    assert sorted(r.k for r in after_high_water(source, empty, "t").collect()) == [1, 2, 3]
    assert after_high_water(source, None, "t").count() == 4


def test_payment_labels(spark):
    df = _df(spark, [("Card", "Success"), ("Card", "Failed"), ("Card", "Pending"),
                     ("Card", "Refunded"), ("card", "Success"), ("Cash", "Success"),
                     (None, None)], "payment_method string, payment_status string")
    got = [r[0] for r in df.select(online_payment_status()).collect()]
    assert got == ["online-sucess", "online-failed", "online-pending", "offline", "offline",
                   "offline", "offline"]


def test_name_and_phone(spark):
    # Made-up names and phone numbers.
    df = _df(spark, [("Ada", None, "+1-202-555-0147x09"), ("Ada ", "Lee", "n/a"),
                     ("A", "B", None), ("A", "B", "０１2")], "f string, l string, p string")
    got = [tuple(r) for r in df.select(full_name("f", "l"), digits_only("p")).collect()]
    assert got == [(None, "1202555014709"), ("Ada  Lee", ""), ("A B", None), ("A B", "2")]


def test_json_and_time_parsing(spark):
    df = _df(spark, [('{"a":1,"b":280,"z":0}',), ('{"a":"x","b":2}',), ("nope",),
                     ('{"a":1, "b":', ), ("[1]",)], "v string")
    got = [tuple(r) for r in df.select(parse_json("v", "a int, b double").alias("m"))
           .select("m.*").collect()]
    assert got == [(1, 280.0), (None, 2.0), (None, None), (None, None), (None, None)]
    assert [r[0] for r in df.select(is_json_object("v")).collect()] == \
        [True, True, False, False, False]
    times = _df(spark, [("2025-01-02T03:04:05.123456",), ("2025-01-02T03:04:05",),
                        ("junk",), ("2025-01-02 03:04:05",), ("2025-02-30T00:00:00",),
                        ("2025-01-02T03:04:05.1234567",)], "s string")
    got = [r[0] for r in times.select(parse_iso_local("s")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 3, 4, 5, 123456), dt.datetime(2025, 1, 2, 3, 4, 5),
                   None, None, None, None]


def test_explode_skips_empty_and_null(spark):
    df = _df(spark, [(1, [("i1", 2)]), (2, []), (3, None)],
             "o int, items array<struct<id:string,q:int>>")
    got = explode_items(df, "items", ["o"], {"id": "item_id", "q": "quantity"}).collect()
    assert [tuple(r) for r in got] == [(1, "i1", 2)]


def test_order_totals_half_up(spark):
    df = _df(spark, [("o1", [("ITEM1", "x", 2, 100.0, None), ("ITEM2", "y", 1, 50.0, None)], 25.5),
                     ("o2", [("ITEM1", "x", None, 1.0, None)], 10.0),
                     ("o3", [("ITEM1", "x", 1, 10.05, None)], None)],
             "order_id string, items array<struct<item_id:string,name:string,quantity:int,"
             "price:double,total:double>>, delivery_fee double")
    got = {r.order_id: r for r in order_totals(df).collect()}
    assert (got["o1"].computed_subtotal, got["o1"].computed_taxes,
            got["o1"].computed_total) == (250.0, 12.5, 288.0)
    assert got["o2"].computed_subtotal is None and got["o2"].computed_total is None
    assert got["o3"].computed_taxes == 0.5 and got["o3"].computed_total is None
    assert got["o1"].first_item_id == "ITEM1" and got["o1"].line_count == 2


def test_quality_checks(spark):
    df = _df(spark, [(1,), (None,), (2,), (2,)], "id bigint")
    assert [tuple(r) for r in duplicate_keys(df, "id").collect()] == [("2", 2)]
    assert null_count(df, "id").first()[0] == 1


def test_newest_per_key_plan_limits_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("t"))
    plan = latest_per_key(df, ["k"], "t")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_high_water_bound_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "src")
    _df(spark, [(1, T(1)), (2, T(5))], "k bigint, t timestamp").write.parquet(path)
    target = _df(spark, [(1, T(2))], "k bigint, t timestamp")
    q = after_high_water(spark.read.parquet(path), target, "t")
    q.collect()
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(t,ScalarSubquery" in plan


def _transformations(spark, folder):
    from strata.plans import food, ride
    from strata.sources.tables import read_source
    from strata.sources.topics import landed_text

    messages = read_source(spark, folder, "food_messages")
    log = ride.feed_log(spark, folder, "customers")
    trips = ride.feed_log(spark, folder, "trips")
    return {
        "orders_silver": food.orders_silver(landed_text(messages, "orders")),
        "topic_quality": food.topic_quality_report(messages),
        "customers_silver": ride.silver_current("customers", ride.bronze_of(log)),
        "customers_history": ride.history_after_daily_runs("customers", log),
        "daily_upserts": ride.silver_after_daily_upserts("customers", log),
        "trips_daily": ride.trips_after_daily_runs(trips),
    }


def test_transformations_run_without_python_evaluation(spark, small):
    for name, df in _transformations(spark, small).items():
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython",
                                                  "MapInPandas", "PythonUDF")), name
        assert "FileScan parquet" in plan, name


def test_skew_safe_rank_equals_the_window(spark):
    from strata.operators.dedup import recency_rank

    rows = [(None if i % 5 == 0 else i % 3, T(i % 7), f"v{i % 4}") for i in range(200)]
    rows += [(None, T(1), "v1")] * 3  # identical rows take consecutive numbers
    df = _df(spark, rows, "k bigint, t timestamp, v string").repartition(7)
    plain = recency_rank(df, ["k"], "t")
    safe = recency_rank(df, ["k"], "t", skew_safe=True)
    assert sorted(map(tuple, safe.collect()), key=repr) == \
        sorted(map(tuple, plain.collect()), key=repr)


_rows_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 6) | st.none(), st.sampled_from(["x", "y", "z"])),
    max_size=10)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_rows_strategy, _rows_strategy)
def test_replaying_a_merge_changes_nothing(spark, target_rows, batch_rows):
    schema = "k bigint, t timestamp, v string"
    target = latest_per_key(_df(spark, [(k, T(t), v) for k, t, v in target_rows], schema),
                            ["k"], "t")
    batch = latest_per_key(_df(spark, [(k, T(t), v) for k, t, v in batch_rows], schema),
                           ["k"], "t")
    once = upsert_if_newer(target, batch, ["k"], "t")
    once_rows = sorted(map(tuple, once.collect()), key=repr)
    again = upsert_if_newer(_df(spark, once_rows, schema), batch, ["k"], "t")
    assert sorted(map(tuple, again.collect()), key=repr) == once_rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 9) | st.none(),
                                   st.sampled_from(["x", "y"])), max_size=6),
                min_size=1, max_size=4))
def test_history_keeps_one_open_version_and_no_gaps(spark, runs):
    schema = "k bigint, t timestamp, v string"
    h = None
    seen = []
    for run in runs:
        seen += [(k, T(t), v) for k, t, v in run]
        if not seen:
            continue
        current = latest_per_key(_df(spark, seen, schema), ["k"], "t")
        h = snapshot_initial(current, "k", "t") if h is None else \
            snapshot_advance(h, current, "k", "t")
        h = _df(spark, [tuple(r) for r in h.collect()], h.schema)
    if h is None:
        return
    assert broken_intervals(h, "k").where("bad").count() == 0
    keys = {k for k, t, _ in seen if t is not None}
    assert {r.k for r in h.where("valid_to = timestamp'9999-12-31'").collect()} == keys


def test_exact_sum_does_not_depend_on_partitioning(spark):
    from strata.functions.numbers import exact_sum

    values = [0.1, 0.2, 0.3, 1e-3, 12.34, 7.77, None] * 30
    df = _df(spark, [(v,) for v in values], "x double")
    a = df.repartition(1).agg(exact_sum("x")).first()[0]
    b = df.repartition(7).agg(exact_sum("x")).first()[0]
    assert a == b == float(sum(__import__("decimal").Decimal(repr(v)) for v in values if v))
    assert _df(spark, [(None,)], "x double").agg(exact_sum("x")).first()[0] is None


def test_skew_safe_rank_keeps_every_value(spark):
    """Ids above 2**53 beside NULLs, NaN and the last timestamps come back unchanged."""
    from strata.operators.dedup import recency_rank

    rows = [(1, dt.datetime(9999, 12, 31), 2**53 + 1, float("nan")), (1, None, None, None)]
    rows += [(1, T(i), None, float(i)) for i in range(60)] + [(None, None, 2**53 + 1, None)]
    df = _df(spark, rows, "k bigint, t timestamp, id bigint, x double")
    ranked = recency_rank(df, ["k"], "t", skew_safe=True)
    text = ["k", "cast(t as string) t", "id", "x", "version_rank"]
    assert sorted(map(str, ranked.selectExpr(*text).collect())) == \
        sorted(map(str, recency_rank(df, ["k"], "t").selectExpr(*text).collect()))
    assert "Python" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_exact_sum_of_unusual_amounts(spark):
    from strata.functions.numbers import exact_sum

    def total(*values):
        return _df(spark, [(v,) for v in values], "x double").select(exact_sum("x")).first()[0]

    assert total(0.1, 0.2, None) == 0.3 and total(None) is None
    assert total(1e29, 1.0) == 1e29 and total(float("nan"), 1.0) != total(float("nan"), 1.0)


def test_order_totals_of_unusual_prices(spark):
    from strata.operators.orders import order_totals

    schema = "items array<struct<item_id string, quantity int, price double>>, delivery_fee double"
    df = _df(spark, [([("a", 1, 0.0049999999)], 0.0), ([("a", 1, 1e19)], 0.0),
                     ([("a", 2, float("nan"))], 0.0), ([("a", 3, 0.335)], 1.0)], schema)
    got = [r.computed_subtotal for r in order_totals(df).collect()]
    assert got == [0.0, None, None, 1.01]
