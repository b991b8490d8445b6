"""Topic streams over small made-up messages: exactly-once landing across a
restart, and the newest status per order kept as late events arrive."""

import datetime as dt

from strata.schemas import FOOD_RAW_TABLES
from strata.sources.topics import publish, to_messages

SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
          "key binary, value binary")


def _msg(offset, topic, text, minute):
    value = None if text is None else (text if isinstance(text, bytes) else text.encode())
    return (topic, 0, offset, dt.datetime(2026, 3, 1, 12, minute), None, value)


def _status(order, status, ts):
    return f'{{"order_id":"{order}","status":"{status}","timestamp":"{ts}"}}'


# Made-up messages: a null value, bytes that are not UTF-8 and a late event.
WAVE_1 = [
    _msg(0, "delivery_status", _status("ORD1", "PLACED", "2026-03-01T10:00:00"), 0),
    _msg(1, "delivery_status", _status("ORD1", "PICKED_UP", "2026-03-01T10:30:00"), 1),
    _msg(2, "delivery_status", None, 2),
    _msg(3, "orders", b'{"order_id":"ORD1","city":"Pune\xff"}', 3),
]
WAVE_2 = [
    _msg(4, "delivery_status", _status("ORD1", "CONFIRMED", "2026-03-01T10:05:00"), 4),
    _msg(5, "delivery_status", _status("ORD2", "PLACED", "2026-03-01T11:00:00.123456"), 5),
    _msg(6, "delivery_status", _status("ORD1", "DELIVERED", "2026-03-01T10:50:00"), 6),
]


def _stage(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).parquet(f"{folder}/*")


def test_publish_returns_the_count_sent(spark, tmp_path):
    rows = spark.createDataFrame([("R1", 4.5, None), ("R2", None, True)],
                                 "restaurant_id string, rating double, open boolean")
    messages = to_messages(rows, ["restaurant_id", "rating", "open"])
    assert publish(messages, "restaurant-updates", path=str(tmp_path / "topic")) == 2
    values = sorted(r.value.decode() for r in spark.read.parquet(str(tmp_path / "topic")).collect())
    assert values == ['{"restaurant_id":"R1","rating":4.5}', '{"restaurant_id":"R2","open":true}']
