"""Replacing recipe phases on a made-up plant: check order, earlier changes and new ids."""

from __future__ import annotations

from dryline.operators import recipes
from dryline.sources.tables import load_tables
from tests.plantdata import at, recipe, user, write_plant


def _phase(order, seconds=60, actions=()):
    return (order, seconds, 40.0, None, None, None if actions is None else list(actions))


def test_phases_are_replaced_wholly_or_not_at_all(spark):
    fan = (5, "activate", None, 30)
    asked = [
        (1, 1, [_phase(2), _phase(1, 90, [fan, fan])], None, 2),
        (1, 1, [_phase(1, 10, None)], None, 1),
        (2, 1, [_phase(1)], "FORBIDDEN", 0),
        (1, 1, None, "VALIDATION_ERROR", 0),
        (1, 1, [], "VALIDATION_ERROR", 0),
        (1, 9, [_phase(1)], "NOT_FOUND", 0),
        (1, 2, [_phase(None)], "CONFLICT", 0),  # a policy on its phase comes first
        (1, 1, [_phase(1, -1)], "VALIDATION_ERROR", 0),
        (1, 1, [_phase(1, 1, [(5, "Activate", 0, None)])], "VALIDATION_ERROR", 0),
        (1, 1, [_phase(1), _phase(1)], "CONFLICT", 0),
        (1, 1, [_phase(1, 1, [(6, "activate", 0, None)])], "NOT_FOUND", 0),
        (1, 3, [_phase(1, 70, [fan])], None, 1),
    ]
    t = load_tables(spark, write_plant(spark, {
        "app_user": [user(1, admin=True), user(2)],
        "control_device": [(5, "Fan", "fan", "inactive", 1, at(-86400))],
        "recipe_doc": [recipe(1, [(1, 1, 600, []), (2, 2, 300, []), (3, 3, 300, [])]),
                       recipe(2, [(4, 1, 600, [(8, 5, "activate", 0, None)])]), recipe(3, [])],
        "policy_rule": [(1, "threshold", "hot", 4, True, at(-86400), [], [])],
        "floor_request": [(i, at(i), who, "recipe_phases", target, "{}", phases)
                          for i, (who, target, phases, _, _) in enumerate(asked)],
    }))
    outcomes = recipes.replace_recipe_phases(t)
    found = {r.request_id: r for r in outcomes.collect()}
    assert [(found[i].reason, found[i].new_phases) for i in range(len(asked))] == [a[3:] for a in asked]
    assert [found[i].removed_phases for i in (0, 1, 2, 11)] == [3, 2, 0, 0]
    after = {r.recipe_id: r.phases for r in recipes.with_new_phases(t, outcomes).collect()}
    assert [(p.phase_id, p.duration_seconds, p.actions) for p in after[1]] == [(5, 10, [])]
    assert [p.phase_id for p in after[2]] == [4]
    assert [(p.phase_id, p.humidity, [tuple(a) for a in p.actions]) for p in after[3]] == [
        (6, 40.0, [(9, 5, "activate", 0, 30)])]
