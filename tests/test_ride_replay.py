"""The one-pass replays of daily ride runs equal a day-by-day simulation."""

import pytest

from strata.plans import ride
from strata.schemas import CDC
from tests import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _multiset(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


def _changes(spark, folder, entity):
    spec = ride.ENTITIES[entity]
    log = ride.feed_log(spark, folder, entity)
    df = spec.cleanse(ride.with_arrival_day(log), carry=[ride.DAY]) \
        .withColumnRenamed(ride.DAY, "__day")
    return _rows(df), spec


def _order(spec):
    return [CDC, *[c for c in spec.columns if c not in (spec.key, CDC)]]


@pytest.mark.parametrize("entity", ["customers", "drivers", "vehicles", "locations", "payments"])
def test_history_matches_daily_simulation(spark, folder, entity):
    rows, spec = _changes(spark, folder, entity)
    expected = brute.history_of_current_state(rows, spec.key, CDC, _order(spec))
    got = _rows(ride.history_after_daily_runs(entity, ride.feed_log(spark, folder, entity)))
    cols = [*spec.columns, "scd_id", "scd_updated_at", "valid_from", "valid_to"]
    assert _multiset(got, cols) == _multiset(expected, cols)


def test_trip_load_and_history_match_daily_simulation(spark, folder):
    rows, spec = _changes(spark, folder, "trips")
    silver, history, skipped = brute.incremental_trips(rows, "trip_id", CDC, _order(spec))
    log = ride.feed_log(spark, folder, "trips")
    cols = list(spec.columns)
    assert _multiset(_rows(ride.trips_after_daily_runs(log)), cols) == _multiset(silver, cols)
    hcols = [*cols, "scd_id", "scd_updated_at", "valid_from", "valid_to"]
    assert _multiset(_rows(ride.history_after_daily_runs("trips", log)), hcols) == \
        _multiset(history, hcols)
    got_skipped = _rows(ride.trips_skipped(log))
    want_skipped = [dict(trip_id=r["trip_id"], last_updated_timestamp=r[CDC],
                         trip_status=r["trip_status"], mark=m) for r, m in skipped]
    scols = ["trip_id", CDC, "trip_status", "mark"]
    assert _multiset(got_skipped, scols) == _multiset(want_skipped, scols)


def test_daily_upserts_match_simulation(spark, folder):
    rows, spec = _changes(spark, folder, "customers")
    expected = brute.daily_upserts(rows, "customer_id", CDC, _order(spec))
    got = _rows(ride.silver_after_daily_upserts("customers",
                                                ride.feed_log(spark, folder, "customers")))
    cols = list(spec.columns)
    want = [dict(r, process_timestamp=__import__("datetime").datetime.combine(
        d, __import__("datetime").time())) for r, d in expected]
    assert _multiset(got, [*cols, "process_timestamp"]) == \
        _multiset(want, [*cols, "process_timestamp"])
