"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dryline.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, instead of
    running everything before them again. Each call takes a new folder; whoever
    owns the checkpoint folder clears it, as with Spark's own checkpoints.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
