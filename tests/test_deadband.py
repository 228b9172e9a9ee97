"""The deadband fold equals a plain sequential model, however it is partitioned."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dryline.operators.deadband import deadband

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def model(readings, widths, initial=None):
    """Sequential model: readings as (seq, sensor, ts, value)."""
    last = dict(initial or {})
    out = {}
    for seq, sid, ts, value in sorted(readings, key=lambda r: (r[1], r[2], r[0])):
        if sid not in widths:
            out[seq] = (False, "sensor_not_found")
            continue
        w = widths[sid] if widths[sid] is not None else 0.0
        if sid not in last or abs(value - last[sid]) >= w:
            out[seq] = (True, None)
            last[sid] = value
        else:
            out[seq] = (False, "below_sensor_threshold")
    return out


def frames(spark, readings, widths):
    r = spark.createDataFrame(
        [(s, sid, BASE + dt.timedelta(seconds=ts), v) for s, sid, ts, v in readings],
        "seq long, sensor_id long, ts timestamp, value double")
    w = spark.createDataFrame(list(widths.items()), "sensor_id long, threshold double")
    return r, w


def decided(df):
    return {r["seq"]: (r["updated"], r["reason"]) for r in df.collect()}


def test_worked_example(spark):
    values = [50, 51, 51.5, 52, 53, 51.6]
    readings = [(i + 1, 7, i * 10, float(v)) for i, v in enumerate(values)]
    r, w = frames(spark, readings, {7: 1.5})
    got = decided(deadband(r, w))
    assert [s for s, (u, _) in sorted(got.items()) if u] == [1, 3, 5]


def test_null_width_passes_repeats_and_unknown_sensor(spark):
    readings = [(1, 1, 0, 5.0), (2, 1, 1, 5.0), (3, 1, 2, 5.0), (4, 99, 3, 1.0)]
    r, w = frames(spark, readings, {1: None})
    got = decided(deadband(r, w))
    assert got == {1: (True, None), 2: (True, None), 3: (True, None),
                   4: (False, "sensor_not_found")}


def test_ieee_double_comparison(spark):
    readings = [(1, 1, 0, 0.2), (2, 1, 1, 0.3)]
    r, w = frames(spark, readings, {1: 0.1})
    assert decided(deadband(r, w))[2] == (False, "below_sensor_threshold")


def test_hot_sensor_across_partitions_matches_model(spark):
    rnd = random.Random(7)
    widths = {1: 1.5, 2: 0.0, 3: None, 4: 3.0, 5: -1.0}
    readings = []
    seq = 0
    for i in range(3000):
        # sensor 1 is hot: about two thirds of all readings
        sid = 1 if rnd.random() < 0.66 else rnd.choice([2, 3, 4, 5, 6])
        seq += 1
        ts = rnd.randint(0, 5000)  # out-of-order arrival and repeated times
        readings.append((seq, sid, ts, round(rnd.uniform(40, 60), 1)))
    r, w = frames(spark, readings, widths)
    expected = model(readings, widths)
    for parts in (1, 3, 16):
        got = decided(deadband(r.orderBy(F.rand(parts)), w, partitions=parts))
        assert got == expected, parts


def test_initial_state_is_compared_first(spark):
    readings = [(1, 1, 0, 50.5), (2, 1, 1, 52.0)]
    r, w = frames(spark, readings, {1: 1.0})
    init = spark.createDataFrame([(1, 50.0)], "sensor_id long, last_value double")
    got = decided(deadband(r, w, initial=init))
    assert got == model(readings, {1: 1.0}, {1: 50.0})
    assert got[1] == (False, "below_sensor_threshold")


def test_readings_are_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(number):
        worked_out.add(1)
        return number

    readings = [(i, i % 3, i, float(i * 7 % 11)) for i in range(300)]
    widths = {0: 2.0, 1: 5.0, 2: 0.5}
    r, w = frames(spark, readings, widths)
    found = deadband(r.withColumn("value", value("value")), w, partitions=4)
    assert decided(found) == decided(found) == model(readings, widths)
    assert worked_out.value == len(readings)


def test_further_columns_stay_with_their_readings(spark):
    readings = [(i, 1, i, float(i % 5)) for i in range(60)]
    r, w = frames(spark, readings, {1: 2.0})
    got = deadband(r.withColumn("source", F.concat(F.lit("s"), "seq")), w, partitions=3, keep=("source",))
    assert {(x.seq, x.source) for x in got.collect()} == {(i, f"s{i}") for i in range(60)}


def test_accepted_only_returns_the_readings_that_update_their_sensor(spark):
    rnd = random.Random(5)
    readings = [(i, rnd.choice([1, 1, 1, 2, 3, 9]), i, float(rnd.randrange(12))) for i in range(400)]
    widths = {1: 4.0, 2: None, 3: 2.5}
    r, w = frames(spark, readings, widths)
    without_value = r.limit(5).select((F.col("seq") + 1000).alias("seq"), "sensor_id", "ts",
                                      F.lit(None).cast("double").alias("value"))
    expected = {seq: found for seq, found in model(readings, widths).items() if found[0]}
    for parts in (1, 6):
        assert decided(deadband(r.union(without_value), w, partitions=parts, accepted_only=True)) == expected
