"""Writing job results: new table snapshots and idempotent appends.

Parquet tables are never updated in place. A job writes the table it
produces as a new snapshot folder named by a run key (a rerun with the same
key replaces exactly that snapshot), and appends go to their own partition of
an append table (a rerun replaces that partition, so nothing is counted twice).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dryline.session import checkpoint_root

OUTPUT_SETTING = "spark.dryline.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: the ``spark.dryline.output.dir`` setting, else
    ``output`` under the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/output"


def run_key(*parts: str) -> str:
    """A stable key for one run of a job over given inputs."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def write_snapshot(df: DataFrame, table: str, key: str) -> str:
    """Write ``df`` as snapshot ``key`` of ``table``; returns its folder."""
    path = f"{output_root(df.sparkSession)}/{table}/snapshot={key}"
    df.write.mode("overwrite").parquet(path)
    return path


VERSION_SCHEMA = "version string, table string, path string"


def publish(spark: SparkSession, chain: str, version: str, paths: dict[str, str]) -> None:
    """Make written snapshots the tables that later steps of ``chain`` start from.

    Called last, so a job that fails half-way leaves the version before it in force.
    """
    rows = [(version, table, path) for table, path in paths.items()]
    (spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("overwrite")
     .parquet(f"{output_root(spark)}/versions/{run_key(chain)}/{run_key(version)}"))


def versions(spark: SparkSession, chain: str, before: str) -> list[tuple[str, dict[str, str]]]:
    """Published versions of ``chain`` older than ``before``, oldest first, as (version, paths)."""
    try:
        rows = (spark.read.schema(VERSION_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(f"{output_root(spark)}/versions/{run_key(chain)}")
                .where(F.col("version") < before).collect())
    except AnalysisException:  # nothing published yet
        return []
    found: dict[str, dict[str, str]] = {}
    for row in rows:
        found.setdefault(row["version"], {})[row["table"]] = row["path"]
    return sorted(found.items())


def append(df: DataFrame, table: str, key: str) -> str:
    """Append ``df`` to ``table`` as the rows of run ``key`` (replacing an earlier
    write of the same run)."""
    path = f"{output_root(df.sparkSession)}/{table}/run={key}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, table: str, key: str, by: str) -> str:
    """Write ``df`` under ``table`` for run ``key``, one folder per value of ``by``.

    Rows are rebalanced by ``by``: small values share a task, and one that holds much of the data is split.
    """
    path = f"{output_root(df.sparkSession)}/{table}/run={key}"
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)
    return path


def add_empty_folders(path: str, values: DataFrame, rows: DataFrame) -> None:
    """Give each value of the one column of ``values`` its folder under ``path``, with a file that has the columns
    of ``rows`` and no row."""
    by = values.columns[0]
    schema = to_arrow_schema(rows.drop(by).schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                store.create_dir(f"{folder}/{by}={value}")
                parquet.write_table(schema.empty_table(), f"{folder}/{by}={value}/empty.parquet", filesystem=store)
            yield batch

    values.mapInArrow(write, values.schema).write.format("noop").mode("overwrite").save()
