"""Whole-table telemetry results against plain sequential models."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dryline.operators import telemetry as tm
from dryline.operators.ordered import global_position, position_in_time, prior_max
from dryline.sources.tables import load_tables
from tests.conftest import data_root


def _model_deadband(readings, widths):
    last, out = {}, {}
    for seq, sid, ts, value in sorted(readings, key=lambda r: (r[1], r[2], r[0])):
        if sid not in widths:
            out[seq] = (False, "sensor_not_found")
            continue
        w = widths[sid] if widths[sid] is not None else 0.0
        if sid not in last or abs(value - last[sid][0]) >= w:
            out[seq] = (True, None)
            last[sid] = (value, ts, seq)
        else:
            out[seq] = (False, "below_sensor_threshold")
    return out, last


def test_deadband_and_latest_values_on_whole_table(spark):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    decoded = [(r.seq, r.sensor_id, r.ts, r.value) for r in tm.decode_mqtt_feed(t).collect()]
    widths = {r.sensor_id: r.threshold for r in t.sensor_device.collect()}
    expected, last = _model_deadband(decoded, widths)
    got = {r.seq: (r.updated, r.reason) for r in tm.deadband_filter(t).collect()}
    assert got == expected
    latest = {r.sensor_id: (r.last_value, r.updated_at, r.seq)
              for r in tm.latest_sensor_values(t).collect()}
    assert latest == last


def test_prior_max_blocks_equal_one_scan(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("seq"),
                                     ((F.col("id") * 7919) % 1000).alias("v"))
    got = {r.seq: r.pm for r in prior_max(df, "seq", "v", "pm", block_rows=64).collect()}
    best = None
    for seq in range(1, 5001):
        assert got[seq] == best
        v = (seq * 7919) % 1000
        best = v if best is None else max(best, v)


def test_global_position_is_a_dense_rank_of_the_order(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 37) % 3000).alias("k"))
    rows = global_position(df, ["k"], "pos", partitions=7).collect()
    assert sorted((r.k, r.pos) for r in rows) == [(k, k + 1) for k in range(3000)]


def test_position_in_time_ranks_rows_of_all_buckets_and_without_a_time(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 37) % 3000).alias("k")).withColumn(
        "ts", F.when(F.col("k") >= 10, F.timestamp_seconds(F.floor(F.col("k") / 3) * 97)))
    rows = position_in_time(df, ["ts", "k"], "pos").collect()
    assert sorted((r.k, r.pos) for r in rows) == [(k, k + 1) for k in range(3000)]


def test_lateness_against_running_max(spark):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    m = tm.message_lateness(t.mqtt_message.select("seq", "ts"), block_rows=4096)
    got = {r.seq: r.lateness for r in m.collect()}
    best = None
    for r in sorted(t.mqtt_message.select("seq", "ts").collect()):
        late = 0 if best is None else max(0, int((best - r.ts).total_seconds() // 1))
        assert got[r.seq] == late
        best = r.ts if best is None else max(best, r.ts)
