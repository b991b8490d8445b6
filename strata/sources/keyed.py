"""Tables of current rows by key.

:class:`KeyedTable` is merged in place.  Its rows lie in buckets by the hash of their key, one Parquet
partition each.  A merge reads and rewrites only the buckets that hold merged keys (Spark's dynamic
partition overwrite); all other files stay.  :class:`RunLog` suits long series of merges that each touch
keys all over the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import upsert_by_key, upsert_if_newer, upsert_runs_if_newer
from strata.session import has_partitions

BUCKET = "key_bucket"
RUN = "merged_by_run"


class KeyedTable:
    """One row per key under ``path``, in ``buckets`` parts.

    Choose so many buckets that one holds a few hundred megabytes; the number must stay the same for
    the life of the table.  Rows with a NULL key match nothing and are added by every merge; they
    remember the run that added them, so a run that is repeated after a failure replaces its own.
    One writer at a time; a merge that stops between two buckets is completed by repeating it."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets

    def exists(self) -> bool:
        return has_partitions(self.spark, self.path)

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        return self._rows().drop(BUCKET, RUN)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _touched(self, bucketed: DataFrame) -> list[int]:
        return [row[0] for row in bucketed.select(BUCKET).distinct().collect()]

    def stored_for(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all buckets that hold a key of ``rows``."""
        return self._rows().where(F.col(BUCKET).isin(self._touched(self._bucketed(rows)))).drop(BUCKET, RUN)

    def merge(self, rows: DataFrame, cdc: str | None = None, run: int = 0) -> list[int]:
        """Merge ``rows``, at most one per non-null key; returns the buckets written.

        With ``cdc`` a stored row is replaced unless the new one is older or either has no time
        (:func:`strata.operators.merge.upsert_if_newer`); without it, always."""
        batch = self._bucketed(rows).withColumn(RUN, F.lit(run).cast("long")).persist()
        try:
            touched = self._touched(batch)
            merged = batch
            if self.exists():
                null_key = F.lit(False)
                for key in self.keys:
                    null_key = null_key | F.col(key).isNull()
                stored = self._rows().select(*batch.columns).where(
                    F.col(BUCKET).isin(touched) & ~(null_key & (F.col(RUN) == run)))
                merged = (upsert_by_key(stored, batch, self.keys) if cdc is None
                          else upsert_if_newer(stored, batch, self.keys, cdc))
            (merged.repartition(F.col(BUCKET)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path))
            return touched
        finally:
            batch.unpersist()


class RunLog:
    """One row per key under ``path``, replaced by rows that are not older, for many small merges.

    A merge stores its own rows only, in one folder per run, and readers see them merged.  Whenever the
    number of runs has doubled, the table and the runs after it are merged into its next version, so n runs
    rewrite it log2(n) times instead of n times.  Versions appear as a whole, and a run that is repeated
    replaces its own folder.  Runs are numbered 0, 1, 2 and so on; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], cdc: str):
        self.spark, self.path, self.keys, self.cdc = spark, path, list(keys), cdc

    def _found(self, pattern: str) -> list:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath() for status in fs.globStatus(pattern) or []]

    def merged_run(self) -> int:
        """The last run in the merged table, -1 if there is none yet."""
        return max((int(path.getParent().getName()) for path in self._found("merged/*/_SUCCESS")), default=-1)

    def _waiting(self, merged: int) -> list[int]:
        """Stored runs after ``merged``."""
        runs = (int(path.getName().split("=")[1]) for path in self._found(f"runs/{RUN}=*"))
        return sorted(run for run in runs if run > merged)

    def read(self) -> DataFrame:
        merged = self.merged_run()
        table = self.spark.read.parquet(f"{self.path}/merged/{merged}") if merged >= 0 else None
        waiting = self._waiting(merged)
        if table is not None and not waiting:
            return table
        runs = (self.spark.read.option("basePath", f"{self.path}/runs")
                .parquet(*[f"{self.path}/runs/{RUN}={run}" for run in waiting]))
        return upsert_runs_if_newer(table, runs, self.keys, self.cdc, RUN)

    def merge(self, rows: DataFrame, run: int) -> None:
        """Merge ``rows``, at most one per non-null key (see :func:`strata.operators.merge.upsert_if_newer`)."""
        rows.write.mode("overwrite").parquet(f"{self.path}/runs/{RUN}={run}")
        if run >= 2 * (self.merged_run() + 1):
            self.read().write.mode("overwrite").parquet(f"{self.path}/merged/{run}")
