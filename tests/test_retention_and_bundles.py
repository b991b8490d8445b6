"""Weekly retention and dish pairs against plain-Python counts."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from strata.plans import analysis, food
from strata.plans.ride import RidePipeline


def test_retention(spark, folder):
    weeks = {}
    for r in RidePipeline.for_job(spark, folder, "test_retention").trips_daily().collect():
        if r.customer_id is not None and r.trip_start_time is not None and r.trip_status == "Completed":
            day = r.trip_start_time.date()
            weeks.setdefault(r.customer_id, set()).add(day - dt.timedelta(days=day.weekday()))
    last = max(max(own) for own in weeks.values())
    cohorts = Counter(min(own) for own in weeks.values())
    want = set()
    for cohort, customers in cohorts.items():
        for k in range((last - cohort).days // 7 + 1):
            week = cohort + dt.timedelta(weeks=k)
            active = sum(week in own for own in weeks.values() if min(own) == cohort)
            want.add((cohort, k, customers, active, active / customers))
    found = [tuple(r) for r in analysis.run_rider_retention(spark, folder).collect()]
    assert len(found) == len(want) and set(found) == want


def test_dishes(spark, folder):
    orders = {}
    for r in food.run_fact_order_items(spark, folder).collect():
        dish = (r.item_name or "").strip(" \t\r\n").lower()
        if r.order_id is not None and dish:
            orders.setdefault(r.order_id, set()).add(dish)
    single = Counter(dish for held in orders.values() for dish in held)
    pairs = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    found = {(r.dish_a, r.dish_b): r for r in analysis.run_dishes_ordered_together(spark, folder).collect()}
    assert found.keys() == pairs.keys() and pairs
    for (a, b), n in pairs.items():
        r = found[a, b]
        assert (r.orders_together, r.orders_a, r.orders_b) == (n, single[a], single[b])
        assert r.lift == pytest.approx(n * len(orders) / (single[a] * single[b]))
