"""Plain-Python reading of food messages by the documented rules, as a
brute-force reference for the Spark jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")

S, I, D, B = "string", "int", "double", "boolean"
ITEM = {"item_id": S, "name": S, "quantity": I, "price": D, "total": D}
PAYLOADS = {
    "orders": {"order_id": S, "customer_id": S, "restaurant_id": S, "restaurant_name": S,
               "cuisine_type": S, "city": S, "timestamp": S, "items": [ITEM], "subtotal": D,
               "delivery_fee": D, "taxes": D, "total_amount": D,
               "delivery_address": {"street": S, "city": S, "zip": S}, "payment_method": S},
    "delivery_status": {"order_id": S, "delivery_partner_id": S, "delivery_partner_name": S,
                        "status": S, "timestamp": S,
                        "location": {"latitude": D, "longitude": D},
                        "estimated_delivery_minutes": I},
    "restaurant-updates": {"restaurant_id": S, "restaurant_name": S, "timestamp": S,
                           "update_type": S, "is_accepting_orders": B,
                           "average_prep_time_minutes": I, "rating": D, "total_reviews": I},
    "customer-actions": {"order_id": S, "customer_id": S, "timestamp": S, "action_type": S,
                         "food_rating": I, "delivery_rating": I, "complaint_category": S,
                         "cancellation_reason": S},
}


def typed(value, kind):
    if value is None:
        return None
    if isinstance(kind, dict):
        if not isinstance(value, dict):
            return None
        return {k: typed(value.get(k), t) for k, t in kind.items()}
    if isinstance(kind, list):
        if not isinstance(value, list):
            return None
        return [typed(v, kind[0]) for v in value]
    if kind == S:
        return value if isinstance(value, str) else None
    if kind == B:
        return value if isinstance(value, bool) else None
    if isinstance(value, bool):
        return None
    if kind == I:
        return value if isinstance(value, int) and -2**31 <= value < 2**31 else None
    if kind == D:
        return float(value) if isinstance(value, (int, float)) else None
    raise ValueError(kind)


def text_of(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def as_object(text: str | None):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse(text: str | None, topic: str) -> dict:
    obj = as_object(text)
    fields = PAYLOADS[topic]
    if obj is None:
        return {k: None for k in fields}
    return {k: typed(obj.get(k), t) for k, t in fields.items()}


def iso_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def landed(messages: list[dict], topic: str) -> list[str]:
    return [text_of(m["value"]) for m in messages
            if m["topic"] == topic and m["value"] is not None]


def orders_silver(messages):
    out = []
    for text in landed(messages, "orders"):
        p = parse(text, "orders")
        ts = iso_time(p["timestamp"])
        addr = p["delivery_address"] or {}
        items = p["items"]
        out.append(dict(
            order_id=p["order_id"], customer_id=p["customer_id"],
            restaurant_id=p["restaurant_id"], restaurant_name=p["restaurant_name"],
            cuisine_type=p["cuisine_type"], city=p["city"],
            items=None if items is None else [None if it is None else tuple(it.values())
                                              for it in items],
            subtotal=p["subtotal"], delivery_fee=p["delivery_fee"], taxes=p["taxes"],
            total_amount=p["total_amount"], payment_method=p["payment_method"],
            order_timestamp=ts, order_date=ts.date() if ts else None,
            delivery_street=addr.get("street"), delivery_city=addr.get("city"),
            delivery_zip=addr.get("zip")))
    return out


def restaurant_updates_silver(messages):
    out = []
    for text in landed(messages, "restaurant-updates"):
        p = parse(text, "restaurant-updates")
        out.append(dict(restaurant_id=p["restaurant_id"], restaurant_name=p["restaurant_name"],
                        update_type=p["update_type"],
                        is_accepting_orders=p["is_accepting_orders"],
                        average_prep_time_minutes=p["average_prep_time_minutes"],
                        rating=p["rating"], total_reviews=p["total_reviews"],
                        update_timestamp=iso_time(p["timestamp"])))
    return out


def delivery_status_silver(messages):
    out = []
    for text in landed(messages, "delivery_status"):
        p = parse(text, "delivery_status")
        loc = p["location"] or {}
        out.append(dict(order_id=p["order_id"], delivery_partner_id=p["delivery_partner_id"],
                        delivery_partner_name=p["delivery_partner_name"], status=p["status"],
                        estimated_delivery_minutes=p["estimated_delivery_minutes"],
                        status_timestamp=iso_time(p["timestamp"]),
                        latitude=loc.get("latitude"), longitude=loc.get("longitude")))
    return out


def customer_actions_silver(messages):
    out = []
    for text in landed(messages, "customer-actions"):
        p = parse(text, "customer-actions")
        out.append(dict(order_id=p["order_id"], customer_id=p["customer_id"],
                        action_type=p["action_type"], food_rating=p["food_rating"],
                        delivery_rating=p["delivery_rating"],
                        complaint_category=p["complaint_category"],
                        cancellation_reason=p["cancellation_reason"],
                        action_timestamp=iso_time(p["timestamp"])))
    return out


def _rank(row, cols):
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in cols)


def dim_restaurant(updates):
    cols = ["restaurant_id", "restaurant_name", "average_prep_time_minutes", "rating",
            "total_reviews", "is_accepting_orders", "update_type", "update_timestamp"]
    order = ["update_timestamp", *[c for c in cols if c not in ("restaurant_id",
                                                                 "update_timestamp")]]
    best = {}
    for r in updates:
        k = r["restaurant_id"]
        if k not in best or _rank(r, order) > _rank(best[k], order):
            best[k] = r
    return [{c: r[c] for c in cols} for r in best.values()]


def _cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def order_totals(orders):
    out = []
    for o in orders:
        if o["order_id"] is None or not o["items"]:
            continue
        lines = []
        for it in o["items"]:
            q, p = (None, None) if it is None else (it[2], it[3])
            lines.append(None if q is None or p is None
                         else _cents(Decimal(q) * Decimal(repr(p))))
        sub = None if any(x is None for x in lines) else sum(lines, Decimal(0))
        tax = None if sub is None else _cents(sub * Decimal("0.05"))
        fee = o["delivery_fee"]
        total = None if sub is None or fee is None else sub + Decimal(repr(fee)) + tax
        out.append(dict(order_id=o["order_id"], line_count=len(o["items"]),
                        subtotal=None if sub is None else float(sub),
                        taxes=None if tax is None else float(tax),
                        total_amount=None if total is None else float(total),
                        first_item_id=None if o["items"][0] is None else o["items"][0][0]))
    return out


def unreadable(messages):
    out = []
    for m in messages:
        v = m["value"]
        if v is None:
            reason = "null_value"
        else:
            try:
                text = v.decode("utf-8")
                reason = None if as_object(text) is not None else "not_json"
            except UnicodeDecodeError:
                reason = "invalid_utf8"
        if reason:
            out.append(dict(topic=m["topic"], kafka_partition=m["kafka_partition"],
                            kafka_offset=m["kafka_offset"], kafka_ts=m["kafka_ts"],
                            reason=reason))
    return out


def duplicates(messages):
    groups = {}
    for m in messages:
        if m["value"] is not None:
            groups.setdefault((m["topic"], bytes(m["value"])), []).append(m["kafka_ts"])
    return [dict(topic=t, value_md5=hashlib.md5(v).hexdigest(), copies=len(ts),
                 first_offset_ts=min(ts)) for (t, v), ts in groups.items() if len(ts) > 1]


STATUS_ORDER = ["PLACED", "CONFIRMED", "PREPARING", "READY_FOR_PICKUP", "PICKED_UP",
                "OUT_FOR_DELIVERY", "DELIVERED"]


def daily_orders_by_city(orders):
    cols = ["order_id", "customer_id", "restaurant_id", "city", "cuisine_type", "total_amount",
            "subtotal", "taxes", "delivery_fee", "order_timestamp", "payment_method"]
    rows = {tuple(o[c] for c in cols) for o in orders}
    groups = {}
    for r in rows:
        o = dict(zip(cols, r))
        if o["order_id"] is None or o["order_timestamp"] is None:
            continue
        g = groups.setdefault((o["order_timestamp"].date(), o["city"]), [set(), []])
        g[0].add(o["order_id"])
        if o["total_amount"] is not None:
            g[1].append(o["total_amount"])
    return [dict(order_date=d, city=c, orders=len(ids), revenue=sum(v) if v else None)
            for (d, c), (ids, v) in groups.items()]


def delivery_status_funnel(status):
    groups = {}
    for s in status:
        if s["order_id"] is None or s["status"] is None:
            continue
        g = groups.setdefault(s["status"], [set(), 0])
        g[0].add(s["order_id"])
        g[1] += 1
    return [dict(status=k, orders=len(v[0]), events=v[1]) for k, v in groups.items()]


def complaints_by_category(actions):
    groups = {}
    for a in actions:
        if a["action_type"] == "COMPLAINT":
            reason = a["complaint_category"]
        elif a["action_type"] == "CANCELLATION":
            reason = a["cancellation_reason"]
        else:
            continue
        g = groups.setdefault((a["action_type"], reason), [0, set()])
        g[0] += 1
        if a["order_id"] is not None:
            g[1].add(a["order_id"])
    return [dict(action_type=t, reason=r, actions=v[0], orders=len(v[1]))
            for (t, r), v in groups.items()]


def order_total_mismatch(orders):
    out = {}
    for o, t in zip([o for o in orders if o["order_id"] is not None and o["items"]],
                    order_totals(orders)):
        if t["subtotal"] is None:
            continue

        def differs(stated, computed):
            if computed is None:
                return False
            return stated is None or abs(Decimal(repr(stated)) - Decimal(repr(computed))) \
                > Decimal("0.005")
        if (differs(o["subtotal"], t["subtotal"]) or differs(o["taxes"], t["taxes"])
                or differs(o["total_amount"], t["total_amount"])):
            out[o["order_id"]] = dict(order_id=o["order_id"], stated_total=o["total_amount"],
                                      computed_total=t["total_amount"],
                                      stated_taxes=o["taxes"], computed_taxes=t["taxes"])
    return list(out.values())


def orders_missing_lines(orders):
    out = {}
    for o in orders:
        if o["order_id"] is None:
            continue
        state = "null" if o["items"] is None else ("empty" if len(o["items"]) == 0 else None)
        if state:
            k = (o["order_id"], state)
            prev = out.get(k)
            ts = o["order_timestamp"]
            if prev is None or (ts is not None and (prev is None or prev[0] is None or ts > prev[0])):
                out[k] = (ts,)
    return [dict(order_id=k[0], items_state=k[1], order_timestamp=v[0]) for k, v in out.items()]


def order_latest_delivery_status(status):
    def rank(s):
        r = STATUS_ORDER.index(s["status"]) + 1 if s["status"] in STATUS_ORDER else 0
        return ((s["status_timestamp"] is not None, s["status_timestamp"] or 0), r,
                (s["delivery_partner_id"] is not None, s["delivery_partner_id"] or ""))
    best = {}
    for s in status:
        if s["order_id"] is None:
            continue
        if s["order_id"] not in best or rank(s) > rank(best[s["order_id"]]):
            best[s["order_id"]] = s
    return [dict(order_id=k, status=s["status"], status_timestamp=s["status_timestamp"],
                 delivery_partner_id=s["delivery_partner_id"]) for k, s in best.items()]


def topic_quality(messages):
    from collections import Counter
    main = {"orders": "order_id", "delivery_status": "order_id",
            "restaurant-updates": "restaurant_id", "customer-actions": "order_id"}
    out = {}
    values = Counter()
    for m in messages:
        t = m["topic"]
        r = out.setdefault(t, dict(topic=t, messages=0, null_values=0, not_json=0,
                                   redelivered=0, missing_id=0, bad_time=0))
        r["messages"] += 1
        v = m["value"]
        if v is None:
            r["null_values"] += 1
            continue
        values[(t, bytes(v))] += 1
        try:
            obj = as_object(v.decode("utf-8"))
        except UnicodeDecodeError:
            obj = None
        if obj is None:
            r["not_json"] += 1
            continue
        mid = obj.get(main[t])
        if not isinstance(mid, str):
            r["missing_id"] += 1
        if iso_time(obj.get("timestamp")) is None:
            r["bad_time"] += 1
    for (t, _), n in values.items():
        out[t]["redelivered"] += n - 1
    return list(out.values())
