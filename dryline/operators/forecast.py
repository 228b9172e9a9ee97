"""Forecast each climate sensor half an hour ahead.

Drying climate swings in regular cycles. For every sensor and day a wave is fitted to the
readings known half an hour before the day begins: its period from the spectrum of the last
two weeks, its height, mean and phase from the last four days. A reading is then predicted
from its time alone, inside the scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.functions.time import MICROS_PER_DAY, micros
from dryline.operators import telemetry
from dryline.operators.ordered import asof_last
from dryline.session import written
from dryline.sources.tables import Tables

AHEAD_SECONDS = 1800
#: Readings outside these bounds come from broken sensors.
PLAUSIBLE = {"temperature": (-40.0, 200.0), "humidity": (0.0, 100.0)}
#: Readings are reduced to one median per bin, so a sensor's history has a bounded size.
BIN_SECONDS = 600
HISTORY_DAYS, RECENT_DAYS, BLOCK_DAYS = 14, 4, 3
#: Periods searched, in seconds, and the bins that a wave needs.
PERIODS = (3600.0, 2 * 86400.0)
MIN_BINS = 24
DAY = 86400.0


def fit_wave(time: np.ndarray, value: np.ndarray) -> tuple[float, float, float, float] | None:
    """(frequency, mean, cosine, sine) of the wave through ``value``; ``time`` is in seconds
    before the day to forecast (negative). None if the last days hold too few values."""
    recent = time >= -RECENT_DAYS * DAY
    if recent.sum() < MIN_BINS:
        return None
    step = 1 / (8 * BLOCK_DAYS * DAY)
    tried = np.arange(1 / PERIODS[1], 1 / PERIODS[0], step)
    power = np.zeros(len(tried))
    # Blocks add up by power, so a shift of the cycle within the two weeks does no harm.
    for k in range(-(-HISTORY_DAYS // BLOCK_DAYS)):
        block = (time < -k * BLOCK_DAYS * DAY) & (time >= -(k + 1) * BLOCK_DAYS * DAY)
        if block.any():
            turns = np.exp(-2j * np.pi * tried[:, None] * time[block])
            power += np.abs(turns @ (value[block] - value[block].mean())) ** 2
    best, near = None, tried[power.argmax()]
    for frequency in np.linspace(near - step, near + step, 41):
        angle = 2 * np.pi * frequency * time[recent]
        x = np.column_stack((np.ones(len(angle)), np.cos(angle), np.sin(angle)))
        weights = np.linalg.lstsq(x, value[recent], rcond=None)[0]
        error = np.abs(x @ weights - value[recent]).mean()
        if best is None or error < best[0]:
            best = error, (float(frequency), *map(float, weights))
    return best[1]


def _waves(first_day: int, last_day: int):
    """Fit one sensor's waves for all days from ``first_day`` to ``last_day`` (days since 1970)."""
    def fit(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        time, value, out = bins["at"].to_numpy() / 1e6, bins["value"].to_numpy(), []
        for day in range(first_day, last_day + 1):
            before = time - day * DAY
            known = (bins["bin"].to_numpy() * BIN_SECONDS < day * DAY - AHEAD_SECONDS) & (before >= -HISTORY_DAYS * DAY)
            if wave := fit_wave(before[known], value[known]):
                out.append((bins["sensor_id"].iloc[0], day, *wave, value[known].min(), value[known].max()))
        return pd.DataFrame(out, columns=["sensor_id", "day", "frequency", "mean", "cosine", "sine", "low", "high"])
    return fit


def climate_forecast(t: Tables, start: Column, end: Column, first_day: int, last_day: int) -> DataFrame:
    """Temperature and humidity readings from ``start`` until ``end`` with the value ``predicted``
    half an hour before.

    ``first_day`` and ``last_day`` are the days of the range, counted from 1970. A sensor too new
    for a wave is expected to repeat its last sound reading. ``predicted`` is NULL if a sensor has
    no reading that is half an hour old, and 0 if all of those are broken.
    """
    kinds = t.sensor_device.where(F.col("sensor_type").isin(*PLAUSIBLE)).select("sensor_id", "sensor_type")
    readings = written(telemetry.decode_mqtt_feed(t).select("seq", "sensor_id", "ts", "value")
                       .join(kinds, "sensor_id"))
    sound = F.lit(False)
    for kind, (low, high) in PLAUSIBLE.items():
        sound = sound | ((F.col("sensor_type") == kind) & F.col("value").between(low, high))
    history = readings.where(sound)
    bins = (history.where((micros("ts") >= (first_day - HISTORY_DAYS) * MICROS_PER_DAY) & (F.col("ts") < end))
            .groupBy("sensor_id", F.floor(micros("ts") / (BIN_SECONDS * 1_000_000)).alias("bin"))
            .agg(F.avg(micros("ts")).alias("at"), F.median("value").alias("value")))
    key = t.sensor_device.schema["sensor_id"].dataType.simpleString()
    waves = written(bins.groupBy("sensor_id").applyInPandas(
        _waves(first_day, last_day), f"sensor_id {key}, day bigint, frequency double, mean double, cosine double, "
                                     "sine double, low double, high double"))
    seconds = micros("ts") / 1e6 - F.col("day") * DAY
    angle = 2 * np.pi * F.col("frequency") * seconds
    wave = F.col("mean") + F.col("cosine") * F.cos(angle) + F.col("sine") * F.sin(angle)
    wanted = (readings.where((F.col("ts") >= start) & (F.col("ts") < end))
              .withColumn("day", F.floor(micros("ts") / F.lit(MICROS_PER_DAY)))
              .join(waves, ["sensor_id", "day"], "left")
              .withColumn("wave", F.greatest("low", F.least("high", wave))))
    first = readings.groupBy("sensor_id").agg(F.min("ts").alias("first_ts"))
    ahead = F.expr(f"INTERVAL {AHEAD_SECONDS} SECONDS")
    # Readings of sensors without a wave look for the last sound one of half an hour ago.
    lone = wanted.where(F.col("wave").isNull()).select(
        "sensor_id", (F.col("ts") - ahead).alias("ts"), F.lit((1 << 63) - 1).alias("seq"), F.col("seq").alias("asked"))
    last = asof_last(history.join(lone.select("sensor_id").distinct(), "sensor_id", "left_semi"), lone,
                     "sensor_id", "last_value").select(F.col("asked").alias("seq"), "last_value")
    old_enough = F.col("first_ts") <= F.col("ts") - ahead
    return (wanted.join(first, "sensor_id").join(last, "seq", "left")
            .select("seq", "sensor_id", "ts", "value",
                    F.when(old_enough, F.coalesce("wave", "last_value", F.lit(0.0))).alias("predicted")))
