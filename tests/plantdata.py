"""Build small plant table folders from rows written in a test."""

from __future__ import annotations

import datetime as dt
import tempfile

from dryline.schemas import TABLES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def seen(seconds: float) -> dt.datetime:
    """``at(seconds)`` as a collected row shows it (UTC session, no zone)."""
    return at(seconds).replace(tzinfo=None)


def write_plant(spark, tables: dict[str, list[tuple]]) -> str:
    """Write every plant table (empty unless given) under a fresh folder."""
    folder = tempfile.mkdtemp(prefix="plant-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def recipe(recipe_id, phases, fruit_id=1):
    """A recipe document; phases as (phase_id, order, seconds, actions)."""
    return (recipe_id, f"recipe {recipe_id}", "standard", fruit_id, "mango", True, at(-86400),
            [(pid, order, secs, None, None, None, acts) for pid, order, secs, acts in phases])


def user(uid, admin=False, active=True, grants=()):
    return (uid, f"user {uid}", f"user{uid}@plant.test", admin, active, at(-86400), list(grants))


def dryer(dry_id, status="Idle", area_id=1):
    return (dry_id, f"dryer {dry_id}", status, area_id, at(-86400))


def run(batch_id, dry_id, recipe_id, mode="manual", status="pending", created=-60, start=None,
        end=None, elapsed=0, threshold=False, sched=None, user_id=1):
    return (batch_id, start, end, elapsed, status, mode, threshold, False, None, sched, dry_id, 1,
            recipe_id, user_id, at(created))


def opened(dry_id, status="Idle", past=()):
    """A dryer as the period opened; past grants as (grant_id, user, from, until)."""
    return (dry_id, status, list(past))


def request(rid, seconds, action, target=None, body="{}", user_id=1):
    return (rid, at(seconds), user_id, action, target, body)
