"""Spark session settings the library relies on.

All time arithmetic in the library uses epoch microseconds, so results do not
depend on the session time zone; UTC is still set so that shown timestamps and
written partition values read naturally.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dryline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them under this folder, which every executor of the cluster can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    # A single-machine session has no shared folder to name; give it a fresh
    # one of its own so the same code runs unchanged.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dryline-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    The rows are persisted while the checkpoint is written, so the plan runs
    once instead of once for the action and again for the checkpoint files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def written(df):
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    For large tables that several later steps read: each step then reads only its
    columns, and the compressed files take a fraction of a checkpoint's disk.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
