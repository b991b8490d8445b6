"""Plain-Python simulations of the scheduled ride runs, one day at a time.

They follow the job rules literally (a loop over arrival days, dictionaries
for the tables) and serve as the brute-force reference for the one-pass
Spark replays.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

OPEN_END = dt.datetime(9999, 12, 31)
EMPTY_MARK = dt.datetime(1900, 1, 1)


def day_of(source_file: str) -> dt.date:
    m = re.search(r"_([0-9]{8})_[0-9]+\.csv$", source_file)
    return dt.datetime.strptime(m.group(1), "%Y%m%d").date()


def rank_key(row: dict, order: list[str]):
    """Sort key: greater is newer; NULL is lowest in every position."""
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in order)


def newest(rows: list[dict], order: list[str]) -> dict:
    return max(rows, key=lambda r: rank_key(r, order))


def newest_per_key(rows: list[dict], key: str, order: list[str]) -> dict:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r)
    return {k: newest(g, order) for k, g in groups.items()}


def scd_id(key, valid_from: dt.datetime) -> str:
    text = f"{key}|{valid_from:%Y-%m-%d %H:%M:%S}"
    return hashlib.md5(text.encode()).hexdigest()


def snapshot(history: list[dict], open_rows: dict, current: dict, key: str, ts: str) -> None:
    """Advance history by one run of the current-state table, in place."""
    for k, row in current.items():
        if k is None or row[ts] is None:
            continue
        if k in open_rows:
            old = open_rows[k]
            if not row[ts] > old["valid_from"]:
                continue
            old["valid_to"] = row[ts]
        version = dict(row, scd_id=scd_id(k, row[ts]), scd_updated_at=row[ts],
                       valid_from=row[ts], valid_to=OPEN_END)
        history.append(version)
        open_rows[k] = version


def history_of_current_state(rows: list[dict], key: str, ts: str, order: list[str]) -> list[dict]:
    """History after one run per arrival day of a newest-per-key silver table."""
    days = sorted({r["__day"] for r in rows})
    history: list[dict] = []
    open_rows: dict = {}
    for d in days:
        seen = [r for r in rows if r["__day"] <= d]
        snapshot(history, open_rows, newest_per_key(seen, key, order), key, ts)
    return history


def incremental_trips(rows: list[dict], key: str, ts: str, order: list[str]):
    """Silver trips and history after one high-water-mark run per arrival day,
    plus the rows each run skipped (with the mark)."""
    days = sorted({r["__day"] for r in rows})
    target: dict = {}
    null_rows: list[dict] = []
    history: list[dict] = []
    open_rows: dict = {}
    skipped: list[tuple[dict, dt.datetime]] = []
    for i, d in enumerate(days):
        visible = [r for r in rows if r["__day"] <= d]
        if i == 0:
            batch = visible
        else:
            loaded = [r[ts] for r in [*target.values(), *null_rows] if r[ts] is not None]
            mark = max(loaded) if loaded else EMPTY_MARK
            batch = [r for r in visible if r[ts] is not None and r[ts] > mark]
            skipped += [(r, mark) for r in rows if r["__day"] == d
                        and (r[ts] is None or r[ts] <= mark)]
        for k, r in newest_per_key(batch, key, order).items():
            if k is None:
                null_rows.append(r)
            else:
                target[k] = r
        snapshot(history, open_rows, target, key, ts)
    return [*target.values(), *null_rows], history, skipped


def daily_upserts(rows: list[dict], key: str, ts: str, order: list[str]):
    """Silver after one reread-and-upsert run per arrival day; each row is
    paired with the day of the run that last wrote it."""
    days = sorted({r["__day"] for r in rows})
    target: dict = {}
    nulls: list[tuple[dict, dt.date]] = []
    for d in days:
        current = newest_per_key([r for r in rows if r["__day"] <= d], key, order)
        for k, r in current.items():
            if k is None:
                nulls.append((r, d))
            elif k not in target:
                target[k] = (r, d)
            else:
                old = target[k][0]
                if r[ts] is not None and old[ts] is not None and r[ts] >= old[ts]:
                    target[k] = (r, d)
    return [*target.values(), *nulls]
