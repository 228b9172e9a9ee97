"""Change jobs on made-up plants: check order, dependencies between requests,
defaults and new snapshots."""

from __future__ import annotations

from dryline.operators import changes
from dryline.sources.tables import load_tables
from tests.plantdata import at, dryer, recipe, request, run, user, write_plant

ADMIN, OPERATOR = 1, 2


def micros(seconds):
    return int(at(seconds).timestamp()) * 1_000_000


def _plant(spark, requests, **extra):
    tables = {
        "app_user": [user(ADMIN, admin=True), user(OPERATOR, grants=[(1, 1, None)]),
                     user(3, admin=True, active=False)],
        "area": [(1, "north", at(-86400))],
        "dryer": [dryer(1), dryer(2, status="Running", area_id=2)],
        "sensor_device": [(10, "temperature", 1.5, 1, at(-86400)),
                          (11, "humidity", None, 1, at(-86400)),
                          (20, "temperature", 1.0, 2, at(-86400))],
        "control_device": [(5, "Fan A", "fan", "inactive", 1, at(-86400)),
                           (6, None, "lamp", "inactive", 1, at(-86400)),
                           (7, "Fan B", "fan", "inactive", 2, at(-86400))],
        "recipe_doc": [recipe(1, [(1, 1, 600, [(1, 5, "activate", 0, None)]),
                                  (2, 2, 300, [])])],
        "api_request": requests,
    }
    tables.update(extra)
    return load_tables(spark, write_plant(spark, tables))


def test_sensor_and_dryer_patches(spark):
    t = _plant(spark, [
        request(1, 10, "sensor_patch", 10, '{"threshold": 0}', ADMIN),
        request(2, 20, "sensor_patch", 10, '{"threshold": "2.5"}', ADMIN),
        request(3, 30, "sensor_patch", 10, '{"threshold": ""}', ADMIN),
        request(4, 40, "sensor_patch", 11, '{"threshold": null}', ADMIN),
        request(5, 50, "sensor_patch", 11, '{"threshold": 3}', OPERATOR),
        request(6, 10, "dryer_patch", 1, '{"status": "Maintenance", "dry_name": ""}', ADMIN),
        request(7, 20, "dryer_patch", 1, '{"status": "broken"}', ADMIN),
        request(8, 30, "dryer_patch", 1, '{"dry_name": "D-1"}', ADMIN),
    ])
    sensors, results = changes.apply_sensor_patches(t)
    assert {r.sensor_id: (r.threshold, r.patches) for r in sensors.collect()} == {
        10: (2.5, 2), 11: (None, 0), 20: (1.0, 0)}
    assert {r.request_id: r.reason for r in results.collect()} == {
        1: None, 2: None, 3: "VALIDATION_ERROR", 4: None, 5: "FORBIDDEN"}
    dryers, _ = changes.apply_dryer_patches(t)
    assert {r.dry_id: (r.dry_name, r.status, r.patches) for r in dryers.collect()} == {
        1: ("D-1", "Maintenance", 2), 2: ("dryer 2", "Running", 0)}
