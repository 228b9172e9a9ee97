"""Plant, run, user and log listings (set-based versions of the fetch endpoints).

Plant listings take ``visible``, a frame of the dryers to show as ``dry_id`` (None: all),
and every listing takes values to filter by (None: no filter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.operators import scope
from dryline.schemas import AUDIT_STYLES
from dryline.sources.tables import Tables


def list_dryers(t: Tables, visible: DataFrame | None = None, area_id: int | None = None,
                status: str | None = None) -> DataFrame:
    """Dryers with their area name and sensor and device counts."""
    dryers = t.dryer if visible is None else scope.keep_visible(t.dryer, visible, "dry_id")
    sensors = t.sensor_device.groupBy("dry_id").agg(F.count(F.lit(1)).alias("sensors"))
    controls = t.control_device.groupBy("dry_id").agg(F.count(F.lit(1)).alias("controls"))
    return (scope.matching(dryers, area_id=area_id, status=status)
            .select("dry_id", "dry_name", "status", "area_id")
            .join(t.area.select("area_id", "area_name"), "area_id", "left")
            .join(sensors, "dry_id", "left")
            .join(controls, "dry_id", "left")
            .select("dry_id", "dry_name", "status", "area_id", "area_name",
                    F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
                    F.coalesce("controls", F.lit(0)).cast("bigint").alias("controls")))


def list_controls(t: Tables, visible: DataFrame | None = None, control_id: int | None = None,
                  dry_id: int | None = None, control_type: str | None = None) -> DataFrame:
    """Devices with their dryer's name and area."""
    controls = t.control_device if visible is None else scope.keep_visible(t.control_device, visible, "dry_id")
    return (scope.matching(controls, control_id=control_id, dry_id=dry_id, control_type=control_type)
            .select("control_id", "control_name", "control_type", "status", "dry_id")
            .join(t.dryer.select("dry_id", "dry_name", "area_id"), "dry_id", "left")
            .select("control_id", "control_name", "control_type", "status", "dry_id",
                    "dry_name", "area_id"))


def list_batches(t: Tables, status: str | None = None, operation_mode: str | None = None,
                 dry_id: int | None = None, since=None, until=None) -> DataFrame:
    """Every run each active non-admin user may access, one row per (user, run)."""
    runs = scope.matching(t.batch_run, since, until, status=status, operation_mode=operation_mode,
                          dry_id=dry_id)
    runs = runs.select("batch_id", "status", "operation_mode", "dry_id", "recipe_id",
                       "created_at", "start_time", "end_time")
    return (scope.operator_dryers(t).join(runs, "dry_id")
            .select("app_user_id", "batch_id", "status", "operation_mode", "dry_id",
                    "recipe_id", "created_at", "start_time", "end_time"))


def search_users(t: Tables, pattern: str = "", is_admin: bool | None = None,
                 is_active: bool | None = True) -> DataFrame:
    """Users whose email contains a match of ``pattern``, only active ones unless asked
    otherwise; ``%`` and ``_`` stay wildcards and matching is case-sensitive."""
    # The pattern is used as given, with no escape character of its own.
    like = "%" + pattern.replace("\\", "\\\\") + "%"
    return (scope.matching(t.app_user, is_admin=is_admin, is_active=is_active)
            .where(F.col("email").like(like))
            .select("app_user_id", "app_user_name", "email", "is_admin", "is_active",
                    "created_at"))


def first_operator_with_dryers(t: Tables) -> DataFrame:
    """One row (or none): the smallest id of an active non-admin user with an
    accessible dryer, as ``app_user_id``."""
    return scope.operator_dryers(t).agg(F.min("app_user_id").alias("app_user_id")) \
        .where(F.col("app_user_id").isNotNull())


def search_logs(t: Tables, user: DataFrame | None, batch_id: int | None = None, dry_id: int | None = None,
                log_style: str | None = None, since=None, until=None) -> DataFrame:
    """The log as the user in one-row frame ``user`` sees it: rows of runs on
    their dryers, plus every row without a run (as long as they have a dryer).
    Rows of unknown runs are left out. Without ``user`` it is the whole log, as admins see it.
    A ``dry_id`` asks for the rows of runs on that dryer."""
    log = scope.matching(t.plant_log, since, until, batch_id=batch_id, log_style=log_style)
    log = scope.matching(log.join(t.batch_run.select("batch_id", "dry_id"), "batch_id", "left"), dry_id=dry_id)
    if user is not None:
        visible = scope.operator_dryers(t).join(user, "app_user_id", "left_semi").select("dry_id")
        log = scope.keep_visible(log, visible, "dry_id", keep_unattributed=F.col("batch_id").isNull())
    return log.select("log_id", "log_style", "message", "created_at", "batch_id", "sensor_id",
                      "control_id", "app_user_id", "value", "dry_id")


def audit_logs(t: Tables) -> DataFrame:
    """Audit trail rows (logins, permission and configuration changes), repeats kept."""
    return (t.plant_log.where(F.col("log_style").isin(*AUDIT_STYLES))
            .select("log_id", "log_style", "message", "created_at", "app_user_id", "batch_id",
                    "sensor_id"))
