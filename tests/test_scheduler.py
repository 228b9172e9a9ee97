"""Scheduler ticks that build on each other, deletes that leave the rest of a recipe alone, and
reports over small made-up plants."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from dryline.functions.time import ts_lit
from dryline.operators import phases, telemetry
from dryline.plans import runs
from dryline.sources import sinks
from dryline.sources.tables import load_tables
from tests.plantdata import at, dryer, recipe, request, run, seen, user, write_plant

DEVICES = [(5, "fan five", "fan", "inactive", 1, at(0)), (6, "lamp six", "lamp", "inactive", 1, at(0))]


def moment(seconds: int) -> str:
    return seen(seconds).strftime("%Y-%m-%d %H:%M:%S")


def scheduled_plant(spark) -> str:
    stages = [(1, 1, 60, [(1, 5, "activate", 0, None)]), (2, 2, 30, [(2, 6, "activate", 0, None)]),
              (3, 3, 45, [(3, 5, "deactivate", 0, None)])]
    return write_plant(spark, {
        "dryer": [dryer(1), dryer(2)], "control_device": DEVICES, "recipe_doc": [recipe(1, stages)],
        "app_user": [user(1, admin=True)],
        "batch_run": [run(1, 1, 1, mode="scheduled", sched=at(0)), run(2, 1, 1, mode="scheduled", sched=at(5))],
    })


def outcomes(frame) -> dict[int, str]:
    return {r.batch_id: r.outcome for r in frame.collect()}


def test_ticks_build_on_each_other(spark):
    plant, chain = scheduled_plant(spark), uuid.uuid4().hex
    first = outcomes(runs.start_due_batches(spark, plant, moment(10), chain))
    assert first == {1: "started", 2: "skipped"}
    # The dryer is busy now and run 1 no longer waits.
    assert outcomes(runs.start_due_batches(spark, plant, moment(20), chain)) == {2: "skipped"}
    # Repeating a tick gives what it gave before.
    assert outcomes(runs.start_due_batches(spark, plant, moment(10), chain)) == first
    assert outcomes(runs.advance_scheduled_batches(spark, plant, moment(100), chain)) == {1: "running"}
    assert outcomes(runs.advance_scheduled_batches(spark, plant, moment(200), chain)) == {1: "completed"}
    assert outcomes(runs.start_due_batches(spark, plant, moment(210), chain)) == {2: "started"}


def test_versions_are_listed_in_order(spark):
    chain = uuid.uuid4().hex
    assert sinks.versions(spark, chain, "9") == []
    for version in ("2", "1", "3"):
        sinks.publish(spark, chain, version, {"dryer": f"path {version}"})
    assert sinks.versions(spark, chain, "3") == [("1", {"dryer": "path 1"}), ("2", {"dryer": "path 2"})]


def test_longest_silence_of_each_sensor(spark):
    sensors = [(1, "temperature", 1.0, 1, at(0)), (2, "humidity", None, 1, at(0))]
    times = [100, 160, 90_000, 90_010, 250_000]
    messages = [(k, at(s), "b", "plant/feeds/t", bytearray(b"20")) for k, s in enumerate(times)]
    plant = write_plant(spark, {"sensor_device": sensors, "feed_map": [("b", "u", "t", 1, None, None)],
                                "mqtt_message": messages})
    report = telemetry.sensor_silence_report(load_tables(spark, plant), ts_lit(moment(0)), ts_lit(moment(300_000)))
    got = {r.sensor_id: tuple(r)[3:] for r in report.collect()}
    assert got == {1: (5, seen(250_000), 159_990.0, seen(90_010)), 2: (0, None, 300_000.0, seen(0))}


def test_deviation_from_the_set_points_of_the_phase(spark):
    document = list(recipe(1, []))
    document[7] = [(1, 1, 60, 50.0, 40.0, None, []), (2, 2, 60, None, 60.0, None, [])]
    readings = [(10, 42.0), (60, 37.0), (61, 65.0), (500, 59.0)]
    log = [(k, "parameter_change", "reading", at(s), None, 1, None, None, v) for k, (s, v) in enumerate(readings)]
    plant = write_plant(spark, {
        "dryer": [dryer(1)], "sensor_device": [(1, "temperature", 1.0, 1, at(0))], "recipe_doc": [tuple(document)],
        "batch_run": [run(1, 1, 1, status="running", start=at(0))], "plant_log": log})
    rows = telemetry.phase_climate_deviation(load_tables(spark, plant)).orderBy(F.col("phase_id")).collect()
    assert [tuple(r) for r in rows] == [(1, 1, "temperature", 40.0, 2, 39.5, -0.5, 2.5, 3.0),
                                        (1, 2, "temperature", 60.0, 2, 62.0, 2.0, 3.0, 5.0)]
