"""Message topics: reading, landing as raw text, and publishing.

A topic reader returns ``topic, kafka_partition, kafka_offset, kafka_ts, key,
value`` rows (see :func:`read_topics`).  Everything downstream takes that
shape as a DataFrame, whether it came from a broker or from a stored copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import encode_json, is_json_object
from strata.functions.text import is_valid_utf8, utf8_text
from strata.sources.tables import TableStore

MESSAGE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "key", "value")


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message shape used here."""
    return df.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.col("key"), F.col("value"))


def read_topics(spark: SparkSession, topics: Sequence[str],
                options: Mapping[str, str]) -> DataFrame:
    """Read whole topics from the earliest to the latest offset, on executors.

    ``options`` carries ``kafka.bootstrap.servers`` and any ``kafka.*``
    security settings.  One subscription covers all topics; callers split by
    the ``topic`` column.  Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.read.format("kafka").option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest").option("endingOffsets", "latest")
              .option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_rows(reader.load())


def landed_text(messages: DataFrame, topic: str) -> DataFrame:
    """``value string``: every message of ``topic`` with a non-null value,
    decoded as UTF-8 (invalid sequences become U+FFFD); redelivered copies kept."""
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select(utf8_text("value").alias("value")))


def land_topics(messages: DataFrame, store: TableStore,
                tables: Mapping[str, str]) -> dict[str, int]:
    """Land each topic's text in its raw table, replacing the old contents
    only when the topic has messages.

    One scan of the messages writes all topics, split by topic; a topic with
    no message writes nothing, so its table keeps the old contents.  Returns
    the row count per raw table (the stored count when a table was kept).
    """
    rows = (messages.where(F.col("value").isNotNull() & F.col("topic").isin(*tables))
            .select("topic", utf8_text("value").alias("value")))
    store.overwrite_split(rows, "topic", dict(tables))
    return {table: store.row_count(table) if store.exists(table) else 0
            for table in tables.values()}


def unreadable_reason(value: str | Column = "value") -> Column:
    """Why a message cannot be read: 'null_value', 'invalid_utf8' or 'not_json'
    (first that applies), NULL for a readable JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(~is_valid_utf8(v), F.lit("invalid_utf8"))
            .when(~is_json_object(v.cast("string")), F.lit("not_json")))


def to_messages(df: DataFrame, value_columns: Sequence[str], key: str | None = None,
                carry: Sequence[str] = ()) -> DataFrame:
    """``key binary, value string``: one JSON message per row, fields in
    column order, NULL fields left out; the key is NULL unless a column is
    named.  ``carry`` columns are kept alongside."""
    key_col = (F.col(key).cast("string").cast("binary") if key
               else F.lit(None).cast("binary"))
    return df.select(*carry, key_col.alias("key"), encode_json(*value_columns).alias("value"))


def publish(messages: DataFrame, topic: str, options: Mapping[str, str] | None = None,
            path: str | None = None) -> int:
    """Send messages to ``topic`` and return how many were sent.

    With ``options`` (``kafka.bootstrap.servers`` ...) the rows go through
    Spark's Kafka sink from the executors; with ``path`` they are appended to
    a Parquet topic folder instead.  The count is observed during the write,
    so the messages are computed once.
    """
    from pyspark.sql import Observation

    seen = Observation(f"sent_{topic}")
    rows = messages.select("key", F.col("value").cast("binary").alias("value"),
                           F.lit(topic).alias("topic")).observe(seen, F.count(F.lit(1)).alias("n"))
    if options:
        writer = rows.write.format("kafka")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
    elif path:
        rows.write.mode("append").parquet(path)
    else:
        raise ValueError("publish needs broker options or a topic folder")
    return int(seen.get.get("n", 0))
