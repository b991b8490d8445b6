"""Helpers for running vectorised Python over document texts inside tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes that one call of a batch function sees, unless one text is longer.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes."""
    start, size = 0, 0
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for i, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


#: Functions that keep large objects, such as a tokenizer, for later tasks of the same Python worker.
KEPT: list = []


def free_kept(but: Callable | None = None) -> None:
    """Free what the worker keeps for other jobs than the one that uses ``but``."""
    for function in KEPT:
        if function is not but and function.cache_info().currsize:
            function.cache_clear()
            gc.collect()


def map_texts(docs: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
              column: str = "text", limit: int = SLICE_BYTES,
              keeps: Callable | None = None) -> DataFrame:
    """Apply ``fn`` to batches of ``docs`` that are bounded by the bytes of their texts.

    ``keeps`` is the cached function, listed in KEPT, whose objects ``fn`` uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept(keeps)
        for batch in batches:
            for part in slices(batch, column, limit):
                yield fn(part)
        pa.default_memory_pool().release_unused()  # a worker that waits holds no memory of past batches

    return docs.mapInArrow(run, schema)


def fold(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """The document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run: those whose key hashes lowest."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)
