"""Declared schemas of the plant, catalogue, people, run, telemetry and log tables.

Parquet enforces no constraint, so the rules that the tables must obey are kept
here as data (required columns, value domains, lengths, keys) and checked by
``dryline.operators.maintenance``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B, TS = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


PHASE_ACTION = _struct(("action_id", L), ("control_id", L), ("action_type", S),
                       ("start_offset_seconds", I), ("duration_seconds", I))
PHASE = _struct(("phase_id", L), ("phase_order", I), ("duration_seconds", I),
                ("humidity", D), ("temperature", D), ("light", D),
                ("actions", T.ArrayType(PHASE_ACTION)))
CONDITION = _struct(("condition_id", L), ("sensor_id", L), ("value", D), ("cp_operator", S))
POLICY_ACTION = _struct(("action_id", L), ("control_id", L), ("action_type", S))
GRANT = _struct(("scope_id", L), ("area_id", L), ("dry_id", L))
PAST_GRANT = _struct(("grant_id", L), ("app_user_id", L), ("granted_at", TS), ("revoked_at", TS))
REQUESTED_ACTION = _struct(("control_id", L), ("action_type", S), ("start_offset_seconds", I),
                           ("duration_seconds", I))
REQUESTED_PHASE = _struct(("phase_order", I), ("duration_seconds", I), ("humidity", D),
                          ("temperature", D), ("light", D), ("actions", T.ArrayType(REQUESTED_ACTION)))

TABLES: dict[str, T.StructType] = {
    "area": _struct(("area_id", L), ("area_name", S), ("created_at", TS)),
    "dryer": _struct(("dry_id", L), ("dry_name", S), ("status", S), ("area_id", L),
                     ("created_at", TS)),
    "sensor_device": _struct(("sensor_id", L), ("sensor_type", S), ("threshold", D),
                             ("dry_id", L), ("created_at", TS)),
    "control_device": _struct(("control_id", L), ("control_name", S), ("control_type", S),
                              ("status", S), ("dry_id", L), ("created_at", TS)),
    "feed_map": _struct(("broker", S), ("username", S), ("feed", S), ("sensor_id", L),
                        ("dry_id", L), ("control_type", S)),
    "recipe_doc": _struct(("recipe_id", L), ("recipe_name", S), ("recipe_type", S),
                          ("fruit_id", L), ("fruit_name", S), ("is_active", B),
                          ("created_at", TS), ("phases", T.ArrayType(PHASE))),
    "policy_rule": _struct(("policy_id", L), ("policy_type", S), ("policy_name", S),
                           ("phase_id", L), ("is_active", B), ("created_at", TS),
                           ("conditions", T.ArrayType(CONDITION)),
                           ("actions", T.ArrayType(POLICY_ACTION))),
    "app_user": _struct(("app_user_id", L), ("app_user_name", S), ("email", S),
                        ("is_admin", B), ("is_active", B), ("created_at", TS),
                        ("grants", T.ArrayType(GRANT))),
    "batch_run": _struct(("batch_id", L), ("start_time", TS), ("end_time", TS),
                         ("elapsed_seconds", I), ("status", S), ("operation_mode", S),
                         ("threshold_enabled", B), ("is_customize", B),
                         ("scheduled_delay_seconds", I), ("scheduled_start_time", TS),
                         ("dry_id", L), ("fruit_id", L), ("recipe_id", L),
                         ("app_user_id", L), ("created_at", TS)),
    "api_request": _struct(("request_id", L), ("ts", TS), ("app_user_id", L), ("action", S),
                           ("target_id", L), ("body", S)),
    "mqtt_message": _struct(("seq", L), ("ts", TS), ("broker", S), ("topic", S),
                            ("payload", T.BinaryType())),
    "plant_log": _struct(("log_id", L), ("log_style", S), ("message", S), ("created_at", TS),
                         ("batch_id", L), ("sensor_id", L), ("control_id", L),
                         ("app_user_id", L), ("value", D)),
    "dryer_opening": _struct(("dry_id", L), ("status", S), ("past_grants", T.ArrayType(PAST_GRANT))),
    "run_ticket": _struct(("request_id", L), ("batch_id", L)),
    "floor_request": _struct(("request_id", L), ("ts", TS), ("app_user_id", L), ("action", S),
                             ("target_id", L), ("body", S), ("phases", T.ArrayType(REQUESTED_PHASE))),
}
# The run table as it stood when the period opened.
TABLES["run_opening"] = TABLES["batch_run"]

# Value domains of enumerated columns (case-sensitive, as stored).
DRYER_STATUSES = ["Running", "Idle", "Maintenance", "Stopped"]
SENSOR_TYPES = ["temperature", "humidity", "door_state", "light"]
CONTROL_TYPES = ["fan", "lamp"]
CONTROL_STATUSES = ["active", "inactive"]
BATCH_STATUSES = ["pending", "running", "paused", "completed", "failed", "aborted"]
OPERATION_MODES = ["manual", "scheduled"]
ACTION_TYPES = ["activate", "deactivate"]
CP_OPERATORS = [">", "<", ">=", "<=", "="]
LOG_STYLES = ["parameter_change", "sensor_trigger", "device_action", "batch_start",
              "batch_running", "batch_pause", "batch_resume", "batch_abort", "batch_end",
              "audit_login", "audit_permission_change", "audit_config_change"]
AUDIT_STYLES = ["audit_login", "audit_permission_change", "audit_config_change"]
REPORT_TYPES = ["operations", "quality", "incident", "performance"]
FILE_FORMATS = ["pdf", "xlsx"]

# Declared maximum text lengths (VARCHAR sizes of the plant's relational schema).
MAX_LENGTHS = {
    "area": {"area_name": 255},
    "dryer": {"dry_name": 255, "status": 50},
    "sensor_device": {"sensor_type": 50},
    "control_device": {"control_name": 255, "control_type": 50, "status": 50},
    "recipe_doc": {"recipe_name": 255, "recipe_type": 100, "fruit_name": 255},
    "policy_rule": {"policy_type": 100, "policy_name": 255},
    "app_user": {"app_user_name": 255, "email": 255},
    "batch_run": {"status": 50, "operation_mode": 20},
    "plant_log": {"log_style": 60, "message": 1000},
}
