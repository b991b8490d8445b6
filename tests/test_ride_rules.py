"""Single-run ride jobs equal plain-Python readings of the change logs."""

import datetime as dt

import pytest

from strata.plans import checks, ride, ride_runs
from strata.schemas import CDC
from tests import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _bag(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


def _log(spark, folder, entity):
    return _rows(ride.feed_log(spark, folder, entity))


def _clean(entity, r):
    out = dict(r)
    if entity in ("customers", "drivers"):
        out["full_name"] = (None if r["first_name"] is None or r["last_name"] is None
                            else f"{r['first_name']} {r['last_name']}")
        out["cleaned_phone_number"] = (None if r["phone_number"] is None else
                                       "".join(ch for ch in r["phone_number"] if "0" <= ch <= "9"))
    if entity == "payments":
        labels = {"Success": "online-sucess", "Failed": "online-failed",
                  "Pending": "online-pending"}
        out["online_payment_status"] = (labels.get(r["payment_status"], "offline")
                                        if r["payment_method"] == "Card" else "offline")
    return out


@pytest.mark.parametrize("entity", ["customers", "drivers", "vehicles", "locations", "payments"])
def test_silver_single_run(spark, folder, entity):
    spec = ride.ENTITIES[entity]
    rows = [_clean(entity, r) for r in _log(spark, folder, entity)]
    order = [CDC, *[c for c in spec.columns if c not in (spec.key, CDC)]]
    want = list(brute.newest_per_key(rows, spec.key, order).values())
    df = getattr(ride, f"run_{entity}_silver")(spark, folder)
    assert df.columns == [*spec.columns, "process_timestamp"]
    got = _rows(df)
    assert len({r["process_timestamp"] for r in got}) == 1
    assert _bag(got, spec.columns) == _bag(want, spec.columns)


def test_silver_refresh_counts_distinct_keys(spark, folder):
    got = {r["table_name"]: r["rows"] for r in ride.run_silver_refresh(spark, folder).collect()}
    for entity, table in ride.SILVER_NAMES.items():
        keys = {r[ride.ENTITIES[entity].key] for r in _log(spark, folder, entity)}
        assert got[table] == len(keys)


def test_feed_quality_report(spark, folder):
    got = {r["feed"]: r.asDict() for r in ride.run_feed_quality_report(spark, folder).collect()}
    for feed in ("customers", "drivers", "vehicles", "locations", "trips", "payments"):
        rows = _log(spark, folder, feed)
        key = ride.ENTITIES[feed].key
        content = [c for c in rows[0] if c != "source_file"]
        distinct = {tuple(r[c] for c in content) for r in rows}
        tops = {}
        for t in distinct:
            r = dict(zip(content, t))
            if r[key] is None or r[CDC] is None:
                continue
            best = tops.get(r[key])
            if best is None or r[CDC] > best[0]:
                tops[r[key]] = [r[CDC], 1]
            elif r[CDC] == best[0]:
                best[1] += 1
        late = sum(1 for r in rows if r[CDC] is not None
                   and (brute.day_of(r["source_file"]) - r[CDC].date()).days >= 2)
        assert got[feed] == dict(
            feed=feed, rows=len(rows), null_keys=sum(r[key] is None for r in rows),
            null_times=sum(r[CDC] is None for r in rows), repeated_rows=len(rows) - len(distinct),
            tied_keys=sum(1 for v in tops.values() if v[1] >= 2), late_rows=late)


def test_key_checks(spark, folder):
    dup = checks.run_check_unique_keys(spark, folder)
    tables = {r["table_name"] for r in dup.collect()}
    assert not tables & {"customers", "drivers", "locations", "vehicles", "payments"}
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"]
             for r in checks.run_check_not_null_keys(spark, folder).collect()}
    assert len(nulls) == 12
    want = sum(1 for r in _log(spark, folder, "customers") if r["customer_id"] is None)
    assert nulls[("customers", "customer_id")] == (1 if want else 0)


def test_driver_as_of_picks_the_valid_version(spark, folder):
    t = ride.DEFAULT_AS_OF
    rows = _rows(ride.run_driver_state_as_of(spark, folder))
    assert len({r["driver_id"] for r in rows}) == len(rows)
    assert all(r["valid_from"] <= t < r["valid_to"] for r in rows)
    assert all(isinstance(r["valid_to"], dt.datetime) for r in rows)


def test_trip_payment_reconciliation(spark, folder):
    from decimal import Decimal

    trips = _rows(ride_runs.run_trips_incremental(spark, folder))
    payments = _rows(ride.run_payments_silver(spark, folder))
    by_trip = {}
    for p in payments:
        if p["trip_id"] is None:
            continue
        agg = by_trip.setdefault(p["trip_id"], [0, None])
        agg[0] += 1
        if p["payment_status"] == "Success" and p["amount"] is not None:
            agg[1] = (agg[1] or 0) + p["amount"]
    trip_by_id = {t["trip_id"]: t for t in trips if t["trip_id"] is not None}
    want = []
    for tid in set(trip_by_id) | set(by_trip):
        t = trip_by_id.get(tid)
        n, paid = by_trip.get(tid, [0, None])
        if t is None:
            state = "no_trip"
        elif tid not in by_trip:
            state = "no_payment"
        elif t["trip_status"] == "Completed" and (
                paid is None or t["fare_amount"] is None
                or abs(Decimal(repr(paid)) - Decimal(repr(t["fare_amount"]))) > Decimal("0.005")):
            state = "amount_mismatch"
        else:
            state = "ok"
        want.append(dict(trip_id=tid, trip_status=t and t["trip_status"],
                         fare_amount=t and t["fare_amount"], payments=n, state=state))
    got = _rows(ride.run_trip_payment_reconciliation(spark, folder))
    cols = ["trip_id", "trip_status", "fare_amount", "payments", "state"]
    assert _bag(got, cols) == _bag(want, cols)


def test_trip_version_rank_equals_the_window(spark, folder):
    from strata.operators.dedup import recency_rank

    log = ride.feed_log(spark, folder, "trips")
    cols = ["trip_id", CDC, "trip_status", "source_file", "version_rank"]
    plain = recency_rank(log, ["trip_id"], CDC,
                         tie_break=[c for c in log.columns if c not in ("trip_id", CDC)])
    assert _bag(_rows(ride.trip_version_rank(log)), cols) == _bag(_rows(plain), cols)


def test_trip_rows_of_undated_files_are_loaded_or_listed(spark, folder):
    from pyspark.sql import functions as F

    log = ride.feed_log(spark, folder, "trips")
    some = F.col("trip_id") % 10 == 0
    log = log.withColumn("source_file", F.when(some, "trips/late.csv").otherwise(F.col("source_file")))
    assert ride.trips_loaded(log).count() + ride.trips_skipped(log).count() == log.count()



def test_driver_vehicle_history(spark, folder):
    drivers = _rows(ride_runs.run_drivers_history(spark, folder))
    vehicles = _rows(ride_runs.run_vehicles_history(spark, folder))
    want = []
    for d in drivers:
        if d["vehicle_id"] is None:
            continue
        for v in vehicles:
            if v["vehicle_id"] == d["vehicle_id"] and d["valid_from"] < v["valid_to"] \
                    and v["valid_from"] < d["valid_to"]:
                want.append(dict(driver_id=d["driver_id"], vehicle_id=d["vehicle_id"],
                                 full_name=d["full_name"], license_plate=v["license_plate"],
                                 make=v["make"], model=v["model"],
                                 vehicle_type=v["vehicle_type"],
                                 valid_from=max(d["valid_from"], v["valid_from"]),
                                 valid_to=min(d["valid_to"], v["valid_to"])))
    got = ride.run_driver_vehicle_history(spark, folder)
    assert _bag(_rows(got), got.columns) == _bag(want, got.columns)


def test_second_silver_run_merges_into_the_first(spark, small, tmp_path):
    from strata.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path))
    cols = ride.ENTITIES["customers"].columns
    first = _bag(_rows(ride.RidePipeline(spark, small, store).silver("customers")), cols)
    second = ride.RidePipeline(spark, small, store)
    again = _bag(_rows(second.silver("customers")), cols)
    # NULL keys never match, so the rerun adds its NULL-key row once more.
    null_rows = [r for r in first if r[0] is None]
    assert sorted(again, key=repr) == sorted(first + null_rows, key=repr)
    assert second.counts["customers"] == len(first) + len(null_rows)
