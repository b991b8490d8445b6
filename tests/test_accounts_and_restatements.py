"""Accounts tied by contact details, and revenue reports that later runs change."""

import datetime as dt
import re
from collections import Counter, defaultdict

from strata.plans import accounts, restatements
from strata.plans.ride import feed_log


def people_of(rows):
    """Smallest id and size of each account's group, by spreading labels until nothing changes."""
    uses = defaultdict(set)
    for r in rows:
        if r.customer_id is None:
            continue
        uses["id", r.customer_id].add(r.customer_id)
        email = (r.email or "").strip(" \t\r\n\v\f").lower()
        phone = re.sub("[^0-9]", "", r.phone_number or "")
        if email:
            uses["email", email].add(r.customer_id)
        if len(phone) >= 7:
            uses["phone", phone].add(r.customer_id)
    person = {i: i for ids in uses.values() for i in ids}
    changed = True
    while changed:
        changed = False
        for ids in uses.values():
            least = min(person[i] for i in ids)
            for i in ids:
                if person[i] != least:
                    person[i], changed = least, True
    sizes = Counter(person.values())
    return {i: (p, sizes[p]) for i, p in person.items()}


def check_people(customers):
    found = accounts.accounts_by_person(customers).collect()
    want = people_of(customers.collect())
    assert len(found) == len(want)
    assert {r.customer_id: (r.person_id, r.accounts) for r in found} == want
    return want


def test_accounts_of_the_feed(spark, folder):
    check_people(feed_log(spark, folder, "customers"))


def test_accounts_tied_over_old_addresses_and_other_accounts(spark):
    # Made-up customers.
    rows = [(5, "Ann@example.org ", "555-0100"), (5, "new@example.org", None), (3, "\tann@EXAMPLE.org\n", "+1 555 010 0199"),
            (9, None, "1 (555) 0100199"), (1, " ", "12-34"), (2, "", "1234"), (None, "new@example.org", "15550100199"),
            (7, "new@example.org", None), (8, None, None), (8, None, None)]
    rows += [(i, "shared@example.org", None) for i in range(100, 400)]
    customers = spark.createDataFrame(rows, "customer_id long, email string, phone_number string")
    want = check_people(customers)
    assert want[9] == want[7] == (3, 4) and want[1] == (1, 1) and want[399] == (100, 300)
    assert accounts.accounts_by_person(customers.limit(0)).count() == 0


def test_restated_revenue(spark, small):
    """Made-up trips: one completed late, one corrected, one moved to another day, one cancelled."""
    day = dt.datetime(2024, 5, 1, 9)

    def trip(trip_id, run, start, status, fare):
        changed = dt.datetime(2024, 5, run, 12, (trip_id or 0))
        return {"trip_id": trip_id, "trip_start_time": start, "trip_status": status, "fare_amount": fare,
                "last_updated_timestamp": changed, "source_file": f"trips_202405{run:02d}_1.csv"}

    later = day + dt.timedelta(days=1)
    rows = [trip(1, 1, day, "Completed", 0.1), trip(2, 1, day, "Ongoing", 5.0), trip(3, 1, None, "Completed", 9.0),
            trip(2, 2, day, "Completed", 0.2), trip(1, 3, day, "Completed", 0.1), trip(2, 4, day, "Completed", None),
            trip(1, 5, later, "Completed", 0.1), trip(1, 6, later, "Cancelled", 0.1),
            trip(None, 7, later, "Completed", 1e30), trip(None, 8, later, "Completed", 1.5)]
    schema = feed_log(spark, small, "trips").schema
    log = spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in rows], schema)
    found = {(r.trip_date.day, r.run_date.day): tuple(r)[2:] for r in restatements.revenue_restatements(log).collect()}
    assert found == {
        (1, 1): (1, 0.1, 0, None), (1, 2): (2, 0.3, 1, 0.1), (1, 4): (2, 0.1, 2, 0.3),
        (1, 5): (1, None, 2, 0.1), (2, 5): (1, 0.1, 0, None), (2, 6): (0, None, 1, 0.1),
        (2, 7): (1, 1e30, 0, None), (2, 8): (2, 1e30, 1, 1e30)}
    assert restatements.revenue_restatements(log.limit(0)).count() == 0
