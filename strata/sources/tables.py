"""Tables stored as Parquet folders under one root, named ``layer.name``.

Each overwrite goes to a new numbered version folder and becomes visible once
Spark's commit marker is in place, so a job may overwrite a table it reads
(the new state never replaces files the running query still scans), and a
failed write leaves the previous version current; the next write numbers
past the failed folder.  One writer per table is
assumed.  :meth:`TableStore.cleanup` removes the copies that nothing needs any more.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.keyed import KeyedTable

_VERSION = "v"


class TableStore:
    """Named tables under ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Current version of the tables this store wrote (one writer per table),
        # and the DataFrame of each version folder read (versions never change).
        self._current: dict[str, str] = {}
        self._frames: dict[str, DataFrame] = {}
        # Folders this store has begun to write, folders behind published names, and running reads.
        self._made: set[str] = set()
        self._published: dict[str, str] = {}
        self._reads: Counter[str] = Counter()

    # -- paths ---------------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _versions(self, name: str, committed: bool = True) -> list[int]:
        """Version numbers of a table, ascending; with ``committed=False`` also
        folders left by writes that failed before committing.  Commit markers
        are probed from the newest folder down, so a long history costs one
        listing."""
        fs, base = self._fs(self.location(name))
        if not fs.exists(base):
            return []
        found = sorted(int(st.getPath().getName()[1:]) for st in fs.listStatus(base)
                       if st.isDirectory() and st.getPath().getName().startswith(_VERSION)
                       and st.getPath().getName()[1:].isdigit())
        if not committed:
            return found
        for v in reversed(found):
            if fs.exists(self._Path(f"{self.location(name)}/{_VERSION}{v:06d}/_SUCCESS")):
                return [v]
        return []

    def _next_path(self, name: str) -> str:
        versions = self._versions(name, committed=False)
        nxt = (versions[-1] + 1) if versions else 1
        return f"{self.location(name)}/{_VERSION}{nxt:06d}"

    def _current_path(self, name: str) -> str | None:
        if name in self._current:
            return self._current[name]
        versions = self._versions(name)
        if not versions:
            return None
        return f"{self.location(name)}/{_VERSION}{versions[-1]:06d}"

    # -- reads ---------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self._current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        if path not in self._frames:
            self._frames[path] = self.spark.read.parquet(path)
        return self._frames[path]

    def row_count(self, name: str) -> int:
        """Row count of the current version (answered from Parquet footers)."""
        return self.read(name).count()

    # -- writes --------------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace the table's contents with ``df``; returns the stored table."""
        path = self._next_path(name)
        self._made.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._current[name] = path
        return self.read(name)

    def overwrite_counted(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """:meth:`overwrite`, also returning the rows written, counted while
        writing (no second pass over the data)."""
        from pyspark.sql import Observation

        seen = Observation(f"rows_{name.replace('.', '_')}_{uuid.uuid4().hex[:8]}")
        stored = self.overwrite(df.observe(seen, F.count(F.lit(1)).alias("rows")), name)
        return stored, int(seen.get["rows"])

    def overwrite_split(self, df: DataFrame, column: str, tables: dict[str, str]) -> list[str]:
        """Read ``df`` once and split it by ``column`` into several tables.

        ``tables`` maps a value of ``column`` to a table name.  Tables whose value has
        no rows keep their contents.  Returns the tables written.
        """
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        self._made.add(staging)
        df.where(F.col(column).isin(*tables)).write.partitionBy(column).parquet(staging)
        rows = self.spark.read.schema(df.schema).parquet(staging)
        present = {r[0] for r in rows.select(column).distinct().collect()}
        replaced = [value for value in tables if value in present]
        for value in replaced:
            self.overwrite(rows.where(F.col(column) == value).drop(column), tables[value])
        return [tables[value] for value in replaced]

    def overwrite_if_nonempty(self, df: DataFrame, name: str) -> bool:
        """Replace the table only when ``df`` has rows; otherwise keep the old contents."""
        if df.isEmpty():
            return False
        self.overwrite(df, name)
        return True

    def keyed(self, name: str, keys: Sequence[str], buckets: int = 32) -> KeyedTable:
        """A table that is merged in place (see :class:`strata.sources.keyed.KeyedTable`)."""
        return KeyedTable(self.spark, self.location(name), keys, buckets)

    def publish(self, name: str) -> DataFrame:
        """Make the current version readable in Spark's catalog under ``name`` (layer.table).

        The name is a stored view; publishing again moves it to the newer version in one step."""
        layer, table = (f"`{part}`" for part in name.split("."))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS "
                       f"SELECT * FROM parquet.`{self._current_path(name)}`")
        self._published[name] = self._current_path(name)
        return self.spark.table(f"{layer}.{table}")

    # -- upkeep --------------------------------------------------------------
    @contextmanager
    def reading(self, name: str) -> Iterator[DataFrame]:
        """The table's current rows for a longer read: :meth:`cleanup` keeps them until it ends."""
        path = self._current_path(name)
        self._reads[path] += 1
        try:
            yield self.read(name)
        finally:
            self._reads[path] -= 1

    def cleanup(self) -> list[str]:
        """Remove the copies that this store has written and nothing needs: contents that were replaced,
        and what stopped writes left.  Returns the folders removed.

        Current and published contents stay, and those under a running :meth:`reading`.  Folders that
        another store or an earlier process wrote are not touched."""
        needed = {*self._current.values(), *self._published.values(), *(path for path, n in self._reads.items() if n)}
        removed = sorted(self._made - needed)
        for path in removed:
            fs, folder = self._fs(path)
            fs.delete(folder, True)
            self._frames.pop(path, None)
        self._made -= set(removed)
        return removed

    def stored_bytes(self, name: str) -> int:
        """Size of all files stored for a table, needed or not."""
        fs, folder = self._fs(self.location(name))
        return fs.getContentSummary(folder).getLength() if fs.exists(folder) else 0

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Expose ``df`` as a replaceable view ``name`` (no stored copy)."""
        df.createOrReplaceTempView(name.replace(".", "_"))
        return self.spark.table(name.replace(".", "_"))


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A source table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def with_counts(spark: SparkSession, counts: Sequence[tuple[str, int]], name_col: str,
                count_col: str) -> DataFrame:
    """A small report of per-table counts, one row per table."""
    return spark.createDataFrame(list(counts), f"{name_col} string, {count_col} bigint") \
        .select(F.col(name_col), F.col(count_col))
