"""Listings and reports limited by filters and by what a user may see, on a made-up plant."""

from __future__ import annotations

import pytest

from dryline.operators import listings, reports, scope
from dryline.sources.tables import load_tables
from tests.plantdata import at, dryer, recipe, run, seen, user, write_plant

DAY = 86400


@pytest.fixture(scope="module")
def plant(spark):
    return load_tables(spark, write_plant(spark, {
        "area": [(1, "north", at(-DAY)), (2, "south", at(-DAY))],
        "dryer": [dryer(1), dryer(2, "Running"), dryer(3, area_id=2)],
        "sensor_device": [(1, "temperature", 1.0, 1, at(-DAY))],
        "control_device": [(1, "a", "fan", "active", 1, at(-DAY)), (2, "b", "lamp", "active", 1, at(-DAY)),
                           (3, "c", "fan", "active", 3, at(-DAY))],
        "app_user": [user(1, admin=True), user(2, grants=[(8, 2, None), (7, None, 1)]), user(3, active=False)],
        "recipe_doc": [recipe(1, [(1, 1, 60, [])]), recipe(2, [(2, 1, 60, [])], fruit_id=2)],
        "policy_rule": [(k, "threshold", "p", phase, active, at(-DAY), [], [])
                        for k, phase, active in ((1, 1, True), (2, 2, True), (3, 2, False), (4, 99, True))],
        "batch_run": [run(10, 1, 1, status="completed", created=0), run(11, 1, 1, mode="scheduled", created=DAY),
                      run(12, 2, 1, created=0), run(13, 3, 1, created=2 * DAY)],
        "plant_log": [(k, style, "Manual action", at(when), batch, 1, 1, None, 5.0) for k, (style, when, batch) in
                      enumerate([("device_action", 0, 10), ("sensor_trigger", DAY, 10), ("sensor_trigger", 0, 12),
                                 ("device_action", 5, None), ("sensor_trigger", 0, 99)])]}))


def ids(df, column):
    return sorted(r[column] for r in df.collect())


def test_plant_listings(plant):
    own = scope.dryers_of(plant, 2)
    assert ids(own, "dry_id") == [1, 3] and ids(scope.dryers_of(plant, 1), "dry_id") == [1, 2, 3]
    assert ids(scope.dryers_of(plant, 3), "dry_id") == []
    assert ids(listings.list_dryers(plant, own), "dry_id") == [1, 3]
    assert ids(listings.list_dryers(plant, own, area_id=1), "dry_id") == [1]
    assert ids(listings.list_dryers(plant, status="Running"), "dry_id") == [2]
    assert ids(listings.list_controls(plant, own, control_type="fan"), "control_id") == [1, 3]
    assert ids(listings.list_controls(plant, dry_id=1), "control_id") == [1, 2]
    assert ids(listings.list_controls(plant, control_id=2), "control_id") == [2]


def test_runs_and_log(plant):
    assert ids(listings.list_batches(plant), "batch_id") == [10, 11, 13]
    assert ids(listings.list_batches(plant, status="pending", dry_id=1), "batch_id") == [11]
    assert ids(listings.list_batches(plant, operation_mode="manual", since=seen(0), until=seen(DAY)), "batch_id") == [10]
    user_2 = plant.app_user.where("app_user_id = 2").select("app_user_id")
    assert ids(listings.search_logs(plant, user_2), "log_id") == [0, 1, 3]
    assert ids(listings.search_logs(plant, None), "log_id") == [0, 1, 2, 3, 4]
    assert ids(listings.search_logs(plant, user_2, log_style="device_action", since=seen(1)), "log_id") == [3]
    assert ids(listings.search_logs(plant, None, dry_id=2), "log_id") == [2]
    assert ids(listings.search_logs(plant, user_2, batch_id=10, until=seen(0)), "log_id") == [0]
    nobody = plant.app_user.where("app_user_id = 3").select("app_user_id")
    assert ids(listings.search_logs(plant, nobody), "log_id") == []


def test_reports_of_visible_dryers(plant):
    own = scope.dryers_of(plant, 2)
    assert ids(reports.device_utilization(plant, own), "control_id") == [1, 2, 3]
    quality = {r.batch_id: (r.avg_temperature, r.manual_actions) for r in reports.quality_report(plant, own).collect()}
    assert quality == {10: (5.0, 1), 11: (None, 0), 13: (None, 0)}
