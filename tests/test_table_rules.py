"""Every kind of stored-table rule finds its broken row, on a made-up plant."""

from __future__ import annotations

from dryline.operators import maintenance
from dryline.sources.tables import load_tables
from tests.plantdata import at, dryer, recipe, run, user, write_plant


def found(spark, tables):
    issues = maintenance.validate_plant_tables(load_tables(spark, write_plant(spark, tables)))
    return sorted(tuple(r) for r in issues.collect())


def plant(**changed):
    tables = {
        "area": [(1, "north", at(0))], "dryer": [dryer(1)],
        "sensor_device": [(1, "temperature", 1.0, 1, at(0))],
        "control_device": [(1, "a", "fan", "active", 1, at(0))],
        "feed_map": [("broker", "user", "feed", 1, 1, None)],
        "recipe_doc": [recipe(1, [(1, 1, 60, [(1, 1, "activate", None, None)])])],
        "policy_rule": [(1, "threshold", "p", 1, True, at(0), [(1, 1, 5.0, ">")], [(1, 1, "activate")])],
        "app_user": [user(1, grants=[(1, 1, None)])],
        "batch_run": [run(1, 1, 1)],
        "plant_log": [(1, "batch_start", "m", at(0), 1, 1, 1, 1, None)]}
    return tables | changed


def test_sound_tables_have_no_issue(spark):
    assert found(spark, plant()) == []


def test_each_kind_of_rule(spark):
    broken = plant(
        dryer=[dryer(1), dryer(2, "Broken", area_id=9)],
        sensor_device=[(1, "temperature", 1.0, 1, at(0)), (1, None, 1.0, 1, at(0))],
        policy_rule=[(1, "threshold", "p" * 256, 1, True, at(0), [(1, 1, 5.0, "~"), (2, 77, 5.0, ">")], [])],
        app_user=[user(1, grants=[(1, 1, 1), (2, None, None)])],
        plant_log=[(1, "gossip", None, at(0), 5, None, None, None, None)])
    assert found(spark, broken) == [
        ("app_user", "1", "grant", "area_id/dry_id"), ("app_user", "2", "grant", "area_id/dry_id"),
        ("dryer", "2", "domain", "status"), ("dryer", "2", "reference", "area_id"),
        ("plant_log", "1", "domain", "log_style"), ("plant_log", "1", "reference", "batch_id"),
        ("plant_log", "1", "required", "message"),
        ("policy_rule", "1", "domain", "cp_operator"), ("policy_rule", "1", "length", "policy_name"),
        ("policy_rule", "2", "reference", "sensor_id"),
        ("sensor_device", "1", "required", "sensor_type"), ("sensor_device", "1", "unique", "sensor_id")]
