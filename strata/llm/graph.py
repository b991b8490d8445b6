"""Comparing the rows of groups in blocks, and tying linked rows of one block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, keys: list[str], row_id: str, size: int) -> DataFrame:
    """Deal the rows of each group out so that any two of them meet in one small task group.

    Rows of a group go to blocks of about ``size`` rows by a hash of ``row_id``; each pair
    of blocks is one task group, named by the added columns ``low`` and ``high``; ``own`` is the
    row's block.  Groups of
    one row are left out.  Null keys match nothing."""
    blocks = (rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
              .withColumn("_blocks", F.ceil(F.col("_n") / size).cast("int")).drop("_n"))
    own = F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int")
    return (rows.join(blocks, keys).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")})
            .withColumnRenamed("_own", "own").drop("_other", "_blocks"))


def group_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First rows of the groups of a table in which the rows of a group follow one another, and
    the number of rows."""
    new = np.ones(table.num_rows + 1, bool)
    if table.num_rows:
        new[1:-1] = np.any([np.diff(table.column(key).to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups, many in each, from batches sorted by ``keys``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        last = int(group_edges(table, keys)[:-1].max(initial=0))
        if last:
            yield table.slice(0, last)
        rest = table.slice(last).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def tied_roots(a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
    """For links from rows ``a`` to rows ``b``, the first row that each row is connected to."""
    root = np.arange(rows)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        if np.array_equal(lower, root):
            return root
        root = lower


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected to."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        if np.array_equal(lower, root):
            return root
        root = lower
