"""Which fields and value types the messages of each topic really carry."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from strata.functions.text import utf8_text
from strata.schemas import FOOD_PAYLOADS
from strata.session import use_utc
from strata.sources.tables import read_source
from strata.sources.topics import unreadable_reason


class _Fields(list):
    """Names and values of one JSON object; a name that occurs twice keeps both values."""


def _number(text: str) -> int:
    return 0  # only the type counts, so long numbers need no conversion


def _json_type(value: object) -> str:
    for kind, name in ((_Fields, "object"), (list, "array"), (str, "string"), (bool, "boolean"), (int, "number")):
        if isinstance(value, kind):
            return name
    return "null"


def found_fields(text: str) -> set[tuple[str, str]]:
    """Each field path of a JSON object with the types of its values.

    A path joins the names from the top with dots; ``[]`` stands for the elements of an array."""
    found, level = set(), [("", json.loads(text, object_pairs_hook=_Fields, parse_int=_number, parse_float=_number,
                                           strict=False))]
    while level:
        below = []
        for path, value in level:
            children = ([(f"{path}.{name}" if path else name, child) for name, child in value] if isinstance(value, _Fields)
                        else [(f"{path}[]", child) for child in value] if isinstance(value, list) else [])
            found.update((name, _json_type(child)) for name, child in children)
            below += children
        level = below
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for topic, text in zip(batch.column("topic").to_pylist(), batch.column("text").to_pylist()):
            counts.update((topic, *field) for field in found_fields(text))
        columns = list(zip(*((*field, n) for field, n in counts.items()))) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())],
            ["topic", "field_path", "json_type", "messages"])


def declared_fields(kind: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Field paths of a payload schema with the JSON type that each is read from."""
    if path:
        yield path, ("object" if isinstance(kind, StructType) else "array" if isinstance(kind, ArrayType) else
                     "string" if isinstance(kind, StringType) else "boolean" if isinstance(kind, BooleanType) else "number")
    if isinstance(kind, StructType):
        for field in kind:
            yield from declared_fields(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, ArrayType):
        yield from declared_fields(kind.elementType, f"{path}[]")


def field_drift(messages: DataFrame) -> DataFrame:
    """Per topic, field path and JSON type: the readable messages that hold such a value, and whether
    silver reads it there.

    Each message is walked once and counted where it lies; only the counts are shuffled."""
    readable = (messages.where(unreadable_reason("value").isNull())
                .select("topic", utf8_text("value").alias("text")))
    counts = (readable.mapInArrow(_count_fields, "topic string, field_path string, json_type string, messages long")
              .groupBy("topic", "field_path", "json_type").agg(F.sum("messages").alias("messages")))
    known = messages.sparkSession.createDataFrame(
        [(topic, path, kind) for topic, schema in FOOD_PAYLOADS.items() for path, kind in declared_fields(schema)],
        "topic string, field_path string, kind string")
    is_read = (F.col("json_type") == F.col("kind")) | (F.col("kind").isNotNull() & (F.col("json_type") == "null"))
    return (counts.join(F.broadcast(known), ["topic", "field_path"], "left")
            .select("topic", "field_path", "json_type", "messages", F.coalesce(is_read, F.lit(False)).alias("declared")))


def run_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field drift of all stored messages."""
    return field_drift(read_source(use_utc(spark), source_dir, "food_messages"))
