"""Order-dependent computations that stay parallel on skewed data.

* ``prior_max``: the largest value among all rows earlier in a global order,
  as a two-level scan: rows are cut into blocks of at most ``block_rows``
  consecutive order keys, block maxima are prefix-scanned on the small block
  table, and each block finishes the scan on its own rows.
* ``global_position``: the 1-based rank of each row in a total order, from a
  range-partitioned sort plus per-partition offsets (no single-partition window).
* ``position_in_time``: the same for rows ordered by a time first, in one shuffle:
  rows are ranked within ten-minute buckets, and each bucket adds the number of
  rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dryline.session import cut_lineage

DEFAULT_BLOCK_ROWS = 1 << 20


def prior_max(df: DataFrame, order_col: str, value_col: str, out: str,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = max(``value_col``) over rows with a smaller ``order_col``
    (NULL for the first row). ``order_col`` must be a unique integer key, so a
    block of ``block_rows`` consecutive keys holds at most that many rows."""
    blk = F.floor(F.col(order_col) / F.lit(block_rows)).cast("bigint")
    with_blk = df.withColumn("_blk", blk)
    block_max = with_blk.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("_blk", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (with_blk.join(carry, "_blk", "left")
            .withColumn(out, F.greatest(F.col("_carry"), F.max(value_col).over(inside)))
            .drop("_blk", "_carry"))


def global_position(df: DataFrame, order_cols: list[str], out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row when all rows are ordered by
    ``order_cols`` (which must be a total order).

    The sorted, range-partitioned rows are materialised in the checkpoint
    folder so that the partition counts and the row ordinals come from the
    same physical partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
             .withColumn("_mid", F.monotonically_increasing_id()))
    parts = cut_lineage(spark, parts)
    # monotonically_increasing_id = partition index << 33 | ordinal within the partition
    pid = F.shiftright(F.col("_mid"), 33)
    ordinal = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = parts.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (parts.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + ordinal + 1).cast("bigint"))
            .drop("_pid", "_off", "_mid"))


def position_in_time(df: DataFrame, order_cols: list[str], out: str, bucket_seconds: int = 600) -> DataFrame:
    """Like ``global_position``, for an order that starts with a timestamp.

    Nothing is written: ``df`` is read twice, once for its times only.
    """
    rows = df.withColumn("_b", F.floor(F.unix_micros(order_cols[0]) / F.lit(bucket_seconds * 1_000_000)))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col("_b").alias("_ob"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    inside = Window.partitionBy("_b").orderBy(*order_cols)
    return (rows.withColumn("_rank", F.row_number().over(inside))
            .join(F.broadcast(offsets), F.col("_b").eqNullSafe(F.col("_ob")))
            .select(*df.columns, (F.col("_off") + F.col("_rank")).cast("bigint").alias(out)))


def asof_last(values: DataFrame, probes: DataFrame, key: str, out: str,
              bucket_seconds: int = 3600) -> DataFrame:
    """For every probe row add ``out``: the ``value`` of the latest row of
    ``values`` with the same ``key`` and (ts, seq) <= the probe's (ts, seq).

    ``values`` has key, ts, seq, value; ``probes`` has key, ts, seq and any
    other columns. Rows are grouped by (key, time bucket), so one busy key is
    spread over many buckets: each bucket takes the last value of the earlier
    buckets from a small per-bucket table and finishes the scan on its own
    rows. The probes' other columns travel along, so no row is looked up again.
    """
    w = bucket_seconds * 1_000_000
    bucket = F.floor(F.unix_micros("ts") / F.lit(w)).cast("bigint")
    v = values.select(key, "ts", "seq", "value").withColumn("_b", bucket)
    p = probes.select(key, "ts", "seq", F.struct(*probes.columns).alias("_probe")).withColumn("_b", bucket)
    per_bucket = (v.groupBy(key, "_b")
                  .agg(F.max_by("value", F.struct("ts", "seq")).alias("_blast"))
                  .unionByName(p.select(key, "_b").distinct()
                               .withColumn("_blast", F.lit(None).cast("double"))))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.groupBy(key, "_b").agg(F.max("_blast").alias("_blast"))
             .withColumn("_carry", F.last("_blast", ignorenulls=True).over(earlier))
             .select(key, "_b", "_carry"))
    rows = (v.withColumn("_kind", F.lit(0))
            .unionByName(p.withColumn("_kind", F.lit(1)), allowMissingColumns=True))
    upto = (Window.partitionBy(key, "_b").orderBy("ts", "seq", "_kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_within", F.last("value", ignorenulls=True).over(upto))
            .where(F.col("_kind") == 1)
            .join(carry, [key, "_b"], "left")
            .select("_probe.*", F.coalesce("_within", "_carry").alias(out)))
