"""The climate forecast beats repeating the last reading and never looks ahead."""

from __future__ import annotations

import bisect
import math
import os
import statistics
from collections import defaultdict

import numpy as np

from dryline.functions.time import ts_lit
from dryline.operators import forecast
from dryline.operators import telemetry as tm
from dryline.sources.tables import load_tables
from tests.conftest import data_root

MARCH_23 = 20535
CUT = "2026-03-24 12:00:00"


def predictions(t, end=MARCH_23 + 1):
    rows = forecast.climate_forecast(t, ts_lit("2026-03-23 00:00:00"), ts_lit("2026-03-25 00:00:00"), MARCH_23, end)
    return {r.seq: r for r in rows.collect()}


def test_forecast_error_and_horizon(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    found = predictions(t)
    known = defaultdict(list)
    for r in tm.decode_mqtt_feed(t).select("sensor_id", "ts", "seq", "value").collect():
        known[r.sensor_id].append((r.ts.timestamp(), r.seq, r.value))
    for rows in known.values():
        rows.sort()
    own, naive = [], []
    for r in found.values():
        at = bisect.bisect_right(known[r.sensor_id], (r.ts.timestamp() - 1800, math.inf)) - 1
        assert (r.predicted is None) == (at < 0)
        if at >= 0:
            assert math.isfinite(r.predicted)
            own.append(abs(r.predicted - r.value))
            naive.append(abs(known[r.sensor_id][at][2] - r.value))
    assert len(own) > 1000
    own, naive = ([x for x in errors if not math.isnan(x)] for errors in (own, naive))
    assert statistics.median(own) <= statistics.median(naive) / 3

    earlier = predictions(t.replaced(mqtt_message=t.mqtt_message.where(f"ts <= TIMESTAMP '{CUT}'")))
    assert earlier and all(r.predicted == found[seq].predicted for seq, r in earlier.items())


def test_wave_is_found_from_scattered_values():
    rng = np.random.default_rng(1)
    time = np.sort(rng.uniform(-14 * 86400, -1800, 900))
    value = 50 + 8 * np.cos(2 * np.pi * time / 19000 + 1) + rng.normal(0, 0.5, 900)
    frequency, mean, cosine, sine = forecast.fit_wave(time, value)
    assert abs(1 / frequency - 19000) < 100 and abs(mean - 50) < 0.2 and abs(np.hypot(cosine, sine) - 8) < 0.3
    assert forecast.fit_wave(time[:10], value[:10]) is None
