"""Rule evaluation and device replay against plain sequential models."""

from __future__ import annotations

import os

import datetime as dt

from pyspark.sql import functions as F

from dryline.operators import controls, eventlog, phases, rules
from dryline.operators import telemetry as tm
from dryline.plans.rules import evaluations
from dryline.sources.tables import load_tables
from tests.conftest import data_root


def _ops(op, a, b):
    if a is None:
        return False
    return {">": a > b, "<": a < b, ">=": a >= b, "<=": a <= b, "=": a == b}.get(op, False)


def test_evaluate_policies_matches_model(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    accepted = sorted((r.ts, r.seq, r.sensor_id, r.value) for r in
                      tm.deadband_filter(t).where(F.col("updated")).collect())
    sensor_dry = {r.sensor_id: r.dry_id for r in t.sensor_device.collect()}
    runs = [r.asDict() for r in t.batch_run.where(F.col("start_time").isNotNull()).collect()]
    phases = {}
    for d in t.recipe_doc.collect():
        ps = sorted(d.phases or [], key=lambda p: (p.phase_order, p.phase_id))
        acc, tl = 0, []
        for p in ps:
            tl.append((p.phase_id, p.phase_order, acc + p.duration_seconds))
            acc += p.duration_seconds
        phases[d.recipe_id] = tl
    policies = [p.asDict(recursive=True) for p in t.policy_rule.collect()]
    latest = {}
    expected = set()
    for ts, seq, sid, value in accepted:
        latest[sid] = value
        dry = sensor_dry.get(sid)
        cover = [r for r in runs if r["dry_id"] == dry and r["start_time"] <= ts
                 and (r["end_time"] is None or ts < r["end_time"])]
        if not cover:
            continue
        run = max(cover, key=lambda r: (r["start_time"], r["batch_id"]))
        tl = phases.get(run["recipe_id"]) or []
        if not tl:
            continue
        clock = int((ts - run["start_time"]).total_seconds() // 1)
        hit = [p for p in tl if clock <= p[2]]
        phase = hit[0] if hit else tl[-1]
        for pol in policies:
            if pol["phase_id"] != phase[0] or not pol["is_active"]:
                continue
            if pol["policy_type"] == "threshold" and not run["threshold_enabled"]:
                continue
            conds = [c for c in pol["conditions"] if sensor_dry.get(c["sensor_id"]) == dry]
            if not conds:
                expected.add((seq, pol["policy_id"], "skipped"))
            elif all(_ops(c["cp_operator"], latest.get(c["sensor_id"]), c["value"])
                     for c in conds):
                expected.add((seq, pol["policy_id"], "fired"))
    got = {(r.seq, r.policy_id, r.outcome) for r in evaluations(t).collect()}
    assert got == expected
    assert any(o == "fired" for _, _, o in expected)


def test_only_sensors_beside_a_tested_one_can_fire_policies(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    sensors = rules.sensors_of_rules(t)
    dry = {r.sensor_id: r.dry_id for r in t.sensor_device.collect()}
    tested = {dry.get(c.sensor_id) for p in t.policy_rule.collect() if p.is_active for c in p.conditions}
    assert {r.sensor_id for r in sensors.collect()} == {s for s, d in dry.items() if d in tested}
    every = rules.policy_device_actions(t, evaluations(t)).collect()
    assert every and sorted(rules.policy_device_actions(t, evaluations(t, sensors)).collect()) == sorted(every)


def test_switches_keep_the_place_of_their_reading_in_the_whole_stream(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    accepted, _ = eventlog.reading_events(t)
    switches, _ = eventlog.rule_events(t, accepted)
    found = sorted(eventlog.policy_switches(t).collect())
    assert found and found == sorted(switches.collect())


def test_readings_meet_recipe_timelines_without_a_shuffle_by_recipe(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    runs = t.batch_run.join(phases.recipe_timelines(t), "recipe_id")
    assert "SortMergeJoin" not in runs._jdf.queryExecution().sparkPlan().toString()


def test_control_history_matches_model(spark):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    manual = {r.request_id: r for r in controls.manual_control_actions(t).collect()}
    execs = {r.request_id: r for r in controls.direct_executes(t).collect()}
    events = sorted([(r.ts, rid, r.control_id, r.status) for rid, r in manual.items()
                     if r.accepted]
                    + [(r.ts, rid, r.control_id, ("set", r.set_to)) for rid, r in execs.items()])
    state, expected = {}, {}
    for ts, rid, cid, what in events:
        cur = state.get(cid, "inactive")
        if isinstance(what, tuple):
            cur = what[1] if what[1] is not None else ("inactive" if cur == "active" else "active")
        else:
            cur = what
        state[cid] = cur
        expected[rid] = cur
    got = {r.request_id: r.status for r in controls.control_state_history(t).collect()}
    assert got == expected


def test_execute_value_truthiness(spark):
    # made-up requests for the test: values of every JSON type
    bodies = ['{}', '{"value": true}', '{"value": 0}', '{"value": "inactive"}', '{"value": ""}',
              '{"value": null}', '{"value": 2.5}', '{"value": [1]}']
    rows = [(i + 1, i, 1, "control_execute", 1, b) for i, b in enumerate(bodies)]
    base = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    req = spark.createDataFrame(
        [(r, base + dt.timedelta(minutes=m), u, a, tg, b) for r, m, u, a, tg, b in rows],
        "request_id long, ts timestamp, app_user_id long, action string, target_id long, "
        "body string")

    class Bundle:
        pass
    t = load_tables(spark, os.path.join(data_root(), "sf0.001"))
    b = Bundle()
    b.requests = lambda *a: req
    b.control_device = spark.createDataFrame([(1, 1)], "control_id long, dry_id long")
    b.app_user = spark.createDataFrame([(1, True, True, [])],
                                       "app_user_id long, is_admin boolean, is_active boolean, "
                                       "grants array<struct<scope_id:long,area_id:long,dry_id:long>>")
    b.user_scope = t.user_scope.limit(0)
    b.dryer = t.dryer
    got = {r.request_id: r.set_to for r in controls.direct_executes(b).collect()}
    assert got == {1: None, 2: "active", 3: "inactive", 4: "active", 5: "inactive",
                   6: "inactive", 7: "active", 8: "active"}


def test_device_replay_across_days_matches_model(spark):
    # made-up commands for the test: toggles and settings over several days
    import random
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, rid = [], 0
    for _ in range(400):
        rid += 1
        value = rnd.choice(["{}", '{"value": true}', '{"value": 0}', "{}", "{}"])
        rows.append((rid, base + dt.timedelta(hours=rnd.uniform(0, 24 * 6)), 1,
                     "control_execute", rnd.choice([1, 2]), value))
    req = spark.createDataFrame(rows, "request_id long, ts timestamp, app_user_id long, "
                                "action string, target_id long, body string")
    t = load_tables(spark, os.path.join(data_root(), "sf0.001"))

    class Bundle:
        pass
    b = Bundle()
    b.requests = lambda *a: req.where(F.col("action").isin(*a)) if a else req
    b.control_device = spark.createDataFrame([(1, 1), (2, 1)], "control_id long, dry_id long")
    b.app_user = spark.createDataFrame(
        [(1, True, True, [])], "app_user_id long, is_admin boolean, is_active boolean, "
        "grants array<struct<scope_id:long,area_id:long,dry_id:long>>")
    b.user_scope = t.user_scope.limit(0)
    b.dryer = t.dryer
    b.batch_run = t.batch_run.limit(0)
    manual = spark.createDataFrame([], "request_id long, control_id long, ts timestamp, "
                                   "accepted boolean, status string")
    got = {r.request_id: r.status for r in controls.control_state_history(b, manual).collect()}
    state, expected, active, switches, last_ts = {}, {}, {}, {}, {}
    end = base + dt.timedelta(days=8)
    for rid, ts, _, _, cid, body in sorted(rows, key=lambda r: (r[1], r[0])):
        cur = state.get(cid, "inactive")
        if body == "{}":
            new = "inactive" if cur == "active" else "active"
        else:
            new = "active" if "true" in body else "inactive"
        if cid in last_ts and cur == "active":
            active[cid] = active.get(cid, 0.0) + (ts - last_ts[cid]).total_seconds()
        switches[cid] = switches.get(cid, 0) + (new != cur)
        state[cid], expected[rid], last_ts[cid] = new, new, ts
    assert got == expected
    history = controls.control_state_history(b, manual)
    end_col = F.lit(end).cast("timestamp")
    dur = {r.control_id: (round(r.active_seconds, 3), r.switches)
           for r in controls.device_on_off_durations(history, end_col).collect()}
    for cid in state:
        if state[cid] == "active":
            active[cid] = active.get(cid, 0.0) + (end - last_ts[cid]).total_seconds()
        assert dur[cid] == (round(active.get(cid, 0.0), 3), switches[cid])
