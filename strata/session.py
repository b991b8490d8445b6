"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed and message times carry no zone and are read as UTC; dates derived
    from them (order_date, trip_date) and the text form of validity times in
    history ids depend on the session zone, so every job pins it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate tables and checkpoints to.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    with no such setting (a test or a laptop run) gets a fresh temporary folder,
    which is then registered as its checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/strata/{job}/{uuid.uuid4().hex}"


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table was written under ``path``, on any file system Spark can reach."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
