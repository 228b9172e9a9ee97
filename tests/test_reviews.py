"""Review reports against plain sequential models and rows written by hand."""

from __future__ import annotations

import operator
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dryline.functions.time import ts_lit
from dryline.operators import controls, reviews
from dryline.operators import telemetry as tm
from dryline.plans import reviews as queries
from dryline.sources.tables import load_tables
from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.plantdata import at, request, run, seen, user, write_plant

DAY = 86400
TESTS = {">": operator.gt, "<": operator.lt, ">=": operator.ge, "<=": operator.le, "=": operator.eq}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (queries.dashboard_filter_cube, queries.DASHBOARD_FILTER_CUBE_SQL),
    (queries.access_usage_review, queries.ACCESS_USAGE_REVIEW_SQL),
], ids=["dashboard_filter_cube", "access_usage_review"])
def test_query_matches_reference_sql(spark, query, sql, folder):
    location = os.path.join(data_root(), folder)
    assert assert_same(query(spark, location), duck(location), sql) > 0


def test_alarm_chatter_matches_model(spark):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    accepted = tm.deadband_filter(t).where(F.col("updated")).select("sensor_id", "ts", "seq", "value").persist()
    by_sensor = defaultdict(list)
    for r in sorted(accepted.collect(), key=lambda r: (r.ts, r.seq)):
        by_sensor[r.sensor_id].append((r.ts, r.value))
    end = seen(28 * DAY)
    expected = {}
    for c in t.policy_condition.collect():
        rows, holding, lengths, start = by_sensor[c.sensor_id], 0, [], None
        for ts, value in rows:
            holds = c.cp_operator in TESTS and c.value is not None and TESTS[c.cp_operator](value, c.value)
            holding += holds
            if holds and start is None:
                start = ts
            elif not holds and start is not None:
                lengths.append((ts - start).total_seconds())
                start = None
        if start is not None:
            lengths.append((end - start).total_seconds())
        expected[c.policy_id, c.condition_id] = (c.sensor_id, len(rows), holding, len(lengths),
                                                 pytest.approx(sum(lengths)), max(lengths, default=0.0))
    got = {(r.policy_id, r.condition_id): tuple(r)[2:] for r in
           reviews.alarm_chatter_report(t, accepted, ts_lit("2026-03-30 00:00:00")).collect()}
    assert got == expected
    assert any(v[3] > 1 for v in got.values())


def test_overrides_replay_the_commands_of_all_sources(spark):
    location = write_plant(spark, {
        "app_user": [user(1, admin=True)],
        "dryer": [(1, "A", "Idle", 1, at(-DAY))],
        "control_device": [(k, f"fan {k}", "fan", "inactive", 1, at(-DAY)) for k in (1, 2)],
        "batch_run": [run(10, 1, 1, start=at(0))],
        "api_request": [
            request(1, 20, "control_execute", 1),                       # toggles what the policy set
            request(2, DAY + 5, "control_execute", 1, '{"value": 1}'),  # already active
            request(3, 2 * DAY, "batch_control", 10, '{"control_id": 1, "action_type": "deactivate"}')]})
    t = load_tables(spark, location)
    policy = spark.createDataFrame([(5, 1, 1, 10, 1, "active", at(10)), (6, 1, 1, 10, 1, "inactive", at(30))],
                                   "seq long, policy_id long, action_id long, batch_id long, control_id long, "
                                   "status string, ts timestamp")
    phase = spark.createDataFrame([(10, 1, 1, "activate", True, at(DAY)), (10, 2, 1, "activate", False, at(DAY)),
                                   (10, 3, 1, "activate", True, None)],
                                  "batch_id long, action_id long, control_id long, action_type string, "
                                  "applied boolean, entered_at timestamp")
    got = sorted(tuple(r) for r in reviews.device_override_report(t, policy, phase).collect())
    # active (policy), inactive (execute), inactive (policy), active (phase), active (execute), inactive (manual)
    assert got == [(1, 1, 2, 1, 1, 2, 4, 3, "inactive"), (2, 1, 0, 0, 0, 0, 0, 0, "inactive")]
    assert controls.control_state_history(t).count() == 3
