"""Bulk change jobs: validate landed API requests in the plant's check order
and apply the valid ones to new table snapshots.

Each job is set-based: the checks are joins against the current tables and
the first failing check names the reason (``VALIDATION_ERROR``,
``FORBIDDEN``, ``NOT_FOUND``, ``CONFLICT``, ``BUSINESS_RULE_VIOLATION``).
Where a later request depends on earlier accepted ones, the dependency is
expressed with windows and first-occurrence aggregates in (ts, request_id)
order instead of a row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline.functions import json as J
from dryline.functions.time import add_seconds
from dryline.operators import scope
from dryline.operators.controls import json_id
from dryline.operators.ordered import global_position
from dryline.schemas import (ACTION_TYPES, CONTROL_STATUSES, CONTROL_TYPES, CP_OPERATORS,
                             DRYER_STATUSES, FILE_FORMATS, REPORT_TYPES, SENSOR_TYPES)
from dryline.sources.tables import Tables

ORDER = ["ts", "request_id"]


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition holds, else NULL."""
    out = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(True))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _callers(t: Tables) -> DataFrame:
    return t.app_user.select(F.col("app_user_id").alias("caller"),
                             F.col("is_active").alias("_caller_active"),
                             (F.col("is_active") & F.col("is_admin")).alias("_caller_admin"))


def _with_caller(req: DataFrame, t: Tables) -> DataFrame:
    return (req.withColumnRenamed("app_user_id", "caller").join(_callers(t), "caller", "left")
            .withColumn("_caller_admin", F.coalesce("_caller_admin", F.lit(False)))
            .withColumn("_caller_active", F.coalesce("_caller_active", F.lit(False))))


def _present(v: str, field: str) -> Column:
    return J.json_present(v, field)


def schedule_choice(v: str, ts: Column) -> tuple[Column, Column, Column]:
    """(has_delay, has_time, valid_one): a positive JSON-number delay or a
    start time later than ``ts``, exactly one of them given."""
    has_delay = _present(v, "scheduled_delay_seconds")
    has_time = _present(v, "scheduled_start_time")
    delay = J.json_number(v, "scheduled_delay_seconds")
    when = J.json_string(v, "scheduled_start_time").try_cast("timestamp")
    delay_ok = delay.isNotNull() & (delay > 0)
    time_ok = when.isNotNull() & (when > ts)
    valid_one = ((has_delay & ~has_time & F.coalesce(delay_ok, F.lit(False)))
                 | (has_time & ~has_delay & F.coalesce(time_ok, F.lit(False))))
    return has_delay, has_time, valid_one


def requested_start(v: str, has_delay: Column) -> Column:
    """The start that a request asks for: after a delay from ``ts``, or at a given time."""
    return F.when(has_delay, add_seconds("ts", J.json_number(v, "scheduled_delay_seconds"))).otherwise(
        J.json_string(v, "scheduled_start_time").try_cast("timestamp"))


def create_requests(t: Tables) -> DataFrame:
    """Run creation requests with the outcome of every check that needs no replayed state.

    ``before_state`` and ``after_state`` are the first failures among the checks that come before
    and after those of the dryer's state at request time; ``start`` is the requested start.
    """
    v = "_v"
    mode = F.col("operation_mode")
    has_delay, has_time, valid_one = schedule_choice(v, F.col("ts"))
    required = ["dry_id", "fruit_id", "recipe_id", "operation_mode"]
    req = t.parsed_requests(
        ["batch_create"], **{f: json_id(v, f) for f in required[:3]},
        operation_mode=J.json_string(v, "operation_mode"),
        _complete=F.forall(F.array(*[F.coalesce(J.json_truthy(v, f), F.lit(False)) for f in required]),
                           lambda given: given),
        _has_delay=has_delay, _has_time=has_time, _valid_one=valid_one, start=requested_start(v, has_delay),
        delay_seconds=J.json_number(v, "scheduled_delay_seconds"),
        threshold_enabled=F.coalesce(J.json_truthy(v, "threshold_enabled"), F.lit(False)),
        is_customize=F.coalesce(J.json_truthy(v, "is_customize"), F.lit(False)))
    known = (req.join(t.dryer.select("dry_id", F.lit(True).alias("_dryer")), "dry_id", "left")
             .join(t.recipe_doc.select("recipe_id", F.lit(True).alias("_recipe")), "recipe_id", "left")
             .join(t.fruit.select("fruit_id", F.lit(True).alias("_fruit")), "fruit_id", "left"))
    before = _first_failure(
        (~F.col("_complete"), "VALIDATION_ERROR"),
        (~mode.isin("manual", "scheduled"), "VALIDATION_ERROR"),
        (F.when(mode == "scheduled", ~F.col("_valid_one"))
         .otherwise(F.col("_has_delay") | F.col("_has_time")), "VALIDATION_ERROR"),
        (~F.col("has_access"), "FORBIDDEN"),
        (F.col("_dryer").isNull(), "NOT_FOUND"))
    after = _first_failure((F.col("_recipe").isNull(), "NOT_FOUND"), (F.col("_fruit").isNull(), "NOT_FOUND"))
    return scope.with_access_at(known, t, "caller", "dry_id", "ts").select(
        "request_id", "ts", "dry_id", "recipe_id", "fruit_id", F.col("caller").alias("app_user_id"),
        "operation_mode", F.when(mode == "scheduled", F.col("start")).alias("start"),
        F.when(mode == "scheduled", F.col("delay_seconds")).alias("delay_seconds"), "threshold_enabled",
        "is_customize", before.alias("before_state"), after.alias("after_state"))


def reschedule_batches(t: Tables) -> DataFrame:
    """Apply schedule changes to pending scheduled runs."""
    req = _with_caller(t.requests("batch_schedule").withColumn("_v", J.parse_body()), t)
    has_delay, has_time, valid_one = schedule_choice("_v", F.col("ts"))
    delay = J.json_number("_v", "scheduled_delay_seconds")
    when = J.json_string("_v", "scheduled_start_time").try_cast("timestamp")
    runs = t.batch_run.select(F.col("batch_id").alias("target_id"), F.col("dry_id").alias("_dry"),
                              F.col("status").alias("_status"), "operation_mode",
                              F.lit(True).alias("_known"))
    j = scope.with_access(req.join(runs, "target_id", "left"), t, "caller", "_dry")
    reason = _first_failure(
        (F.col("_known").isNull(), "NOT_FOUND"),
        (~F.col("has_access"), "FORBIDDEN"),
        ((F.col("_status") != "pending") | (F.col("operation_mode") != "scheduled"),
         "BUSINESS_RULE_VIOLATION"),
        (~valid_one, "VALIDATION_ERROR"))
    ok = reason.isNull()
    return j.select("request_id", F.col("target_id").alias("batch_id"), ok.alias("accepted"),
                    reason.alias("reason"),
                    F.when(ok, F.when(has_delay, add_seconds("ts", delay)).otherwise(when))
                    .alias("new_start"),
                    F.when(ok & has_delay, delay.cast("int")).alias("new_delay"))


def threshold_toggle_requests(t: Tables) -> DataFrame:
    """Validate requests that switch a run's threshold rules on or off."""
    req = _with_caller(t.requests("batch_threshold").withColumn("_v", J.parse_body()), t)
    kind = J.json_kind("_v", "threshold_enabled")
    text = J.json_string("_v", "threshold_enabled")
    parsed = (F.when(kind == "boolean", J.json_bool("_v", "threshold_enabled"))
              .when(text == "true", F.lit(True)).when(text == "false", F.lit(False)))
    runs = t.batch_run.select(F.col("batch_id").alias("target_id"), F.col("dry_id").alias("_dry"),
                              F.lit(True).alias("_known"))
    j = scope.with_access(req.join(runs, "target_id", "left"), t, "caller", "_dry")
    reason = _first_failure((parsed.isNull(), "VALIDATION_ERROR"),
                            (F.col("_known").isNull(), "NOT_FOUND"),
                            (~F.col("has_access"), "FORBIDDEN"))
    ok = reason.isNull()
    return j.select("request_id", F.col("target_id").alias("batch_id"), ok.alias("accepted"),
                    reason.alias("reason"), F.when(ok, parsed).alias("threshold_enabled"))


def threshold_policy_name(batch_id: Column) -> Column:
    """Name of the per-run threshold policy."""
    return F.concat(F.lit("Threshold Policy for Batch "), batch_id.cast("string"))


def upsert_threshold_conditions(t: Tables) -> DataFrame:
    """Find or create each run's threshold policy and upsert the sensor's condition."""
    req = _with_caller(t.requests("threshold_condition").withColumn("_v", J.parse_body()), t)
    sid = J.json_numeric("_v", "sensor_id")
    val = J.json_numeric("_v", "threshold_value")
    op = J.json_string("_v", "cp_operator")
    req = req.select("request_id", "ts", "caller", "_caller_admin",
                     F.col("target_id").alias("batch_id"),
                     F.when(sid == F.floor(sid), sid.cast("bigint")).alias("sensor_id"),
                     (sid.isNotNull() & (sid == F.floor(sid))).alias("_sid_ok"),
                     val.alias("threshold_value"), op.alias("cp_operator"))
    from dryline.operators.phases import phase_timeline
    first_phase = (phase_timeline(t).where(F.col("is_first"))
                   .select("recipe_id", F.col("phase_id").alias("_first_phase")))
    runs = (t.batch_run.select("batch_id", F.col("dry_id").alias("_run_dry"), "recipe_id",
                               F.lit(True).alias("_run_known"))
            .join(first_phase, "recipe_id", "left"))
    sensors = t.sensor_device.select("sensor_id", F.col("dry_id").alias("_sensor_dry"),
                                     F.lit(True).alias("_sensor_known"))
    j = scope.with_access(req.join(runs, "batch_id", "left").join(sensors, "sensor_id", "left"),
                          t, "caller", "_run_dry")
    reason = _first_failure(
        (~F.col("_sid_ok") | F.col("threshold_value").isNull()
         | ~F.col("cp_operator").isin(*CP_OPERATORS), "VALIDATION_ERROR"),
        (F.col("_run_known").isNull() | F.col("_sensor_known").isNull(), "NOT_FOUND"),
        (~F.col("has_access"), "FORBIDDEN"),
        ((F.col("_sensor_dry") != F.col("_run_dry")) | F.col("_first_phase").isNull(),
         "BUSINESS_RULE_VIOLATION"))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    existing = (t.policy_rule.where(F.col("policy_type") == "threshold_condition")
                .groupBy(F.col("phase_id").alias("_first_phase"), F.col("policy_name").alias("_pname"))
                .agg(F.min_by("conditions", "policy_id").alias("_conds")))
    acc = (j.where(F.col("accepted"))
           .withColumn("_pname", threshold_policy_name(F.col("batch_id")))
           .join(existing, ["_first_phase", "_pname"], "left"))
    key = Window.partitionBy("_first_phase", "_pname").orderBy(*ORDER)
    per_sensor = Window.partitionBy("_first_phase", "_pname", "sensor_id").orderBy(*ORDER)
    had_condition = F.exists(F.coalesce("_conds", F.array()),
                             lambda c: c["sensor_id"] == F.col("sensor_id"))
    acc = acc.select("request_id",
                     (F.col("_conds").isNull() & (F.row_number().over(key) == 1))
                     .alias("policy_created"),
                     F.when(had_condition | (F.row_number().over(per_sensor) > 1),
                            F.lit("update")).otherwise(F.lit("insert")).alias("condition_change"))
    return (j.join(acc, "request_id", "left")
            .select("request_id", "batch_id", "accepted", "reason",
                    F.when(F.col("accepted"), F.col("_first_phase")).alias("phase_id"),
                    "policy_created", "condition_change"))


def replace_threshold_actions(t: Tables) -> DataFrame:
    """Replace all actions of the policy owning a condition, for a run's own devices."""
    req = _with_caller(t.requests("threshold_actions").withColumn("_v", J.parse_body()), t)
    acts = F.expr("try_variant_get(_v, '$.actions', "
                  "'array<struct<control_id:bigint,action_type:string>>')")
    req = req.select("request_id", "ts", "caller", F.col("target_id").alias("batch_id"),
                     json_id("_v", "condition_id").alias("condition_id"),
                     (J.json_kind("_v", "actions") == "array").alias("_is_list"),
                     acts.alias("_actions"))
    owners = t.policy_condition.select("condition_id", "policy_id")
    runs = t.batch_run.select("batch_id", F.col("dry_id").alias("_run_dry"),
                              F.lit(True).alias("_run_known"))
    ctrl = t.control_device.select("control_id", F.col("dry_id").alias("_ctrl_dry"))
    per_action = (req.select("request_id", F.explode_outer("_actions").alias("a"))
                  .where(F.col("a").isNotNull())
                  .select("request_id", F.col("a.control_id").alias("control_id"))
                  .join(ctrl, "control_id", "left")
                  .join(req.select("request_id", "batch_id"), "request_id")
                  .join(runs.select("batch_id", "_run_dry"), "batch_id", "left")
                  .groupBy("request_id")
                  .agg(F.bool_and(F.coalesce(F.col("_ctrl_dry") == F.col("_run_dry"),
                                             F.lit(False))).alias("_controls_ok")))
    j = scope.with_access(req.join(owners, "condition_id", "left").join(runs, "batch_id", "left")
                          .join(per_action, "request_id", "left"), t, "caller", "_run_dry")
    types_ok = F.forall(F.coalesce("_actions", F.array()),
                        lambda a: F.coalesce(a["action_type"].isin(*ACTION_TYPES), F.lit(False)))
    reason = _first_failure(
        (~F.col("_is_list") | (F.coalesce(F.size("_actions"), F.lit(0)) <= 0) | ~types_ok,
         "VALIDATION_ERROR"),
        (F.col("_run_known").isNull() | F.col("policy_id").isNull(), "NOT_FOUND"),
        (~F.col("has_access"), "FORBIDDEN"),
        (~F.coalesce(F.col("_controls_ok"), F.lit(False)), "BUSINESS_RULE_VIOLATION"))
    ok = reason.isNull()
    return j.select("request_id", "batch_id", "policy_id", ok.alias("accepted"),
                    reason.alias("reason"),
                    F.when(F.col("_is_list"), F.size("_actions")).alias("action_count"),
                    "ts", "_actions")


def replaced_policy_snapshot(t: Tables, results: DataFrame) -> DataFrame:
    """New policy_rule table: each policy with an accepted replacement takes the
    list of its last accepted request in (ts, request_id) order. New action ids
    continue after the largest existing one."""
    last = (results.where(F.col("accepted"))
            .groupBy("policy_id")
            .agg(F.max_by("_actions", F.struct(*ORDER)).alias("_new")))
    exploded = last.select("policy_id", F.posexplode("_new").alias("_pos", "a"))
    top = t.policy_action.agg(F.max("action_id").alias("_top"))
    numbered = (global_position(exploded, ["policy_id", "_pos"], "_rank").crossJoin(top)
                .groupBy("policy_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    (F.coalesce("_top", F.lit(0)) + F.col("_rank")).cast("bigint").alias("action_id"),
                    F.col("a.control_id").alias("control_id"),
                    F.col("a.action_type").alias("action_type")))).alias("_replacement")))
    return (t.policy_rule.join(numbered, "policy_id", "left")
            .withColumn("actions", F.coalesce("_replacement", "actions")).drop("_replacement"))


def apply_sensor_patches(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(new sensor table, request results): partial deadband width updates."""
    req = _with_caller(t.requests("sensor_patch").withColumn("_v", J.parse_body()), t)
    kind = J.json_kind("_v", "threshold")
    value = J.json_numeric("_v", "threshold")
    known = t.sensor_device.select(F.col("sensor_id").alias("target_id"), F.lit(True).alias("_k"))
    j = req.join(known, "target_id", "left")
    reason = _first_failure(
        (~F.col("_caller_admin"), "FORBIDDEN"),
        (F.col("_k").isNull(), "NOT_FOUND"),
        (~kind.isin("missing", "null") & value.isNull(), "VALIDATION_ERROR"))
    results = j.select("request_id", "ts", F.col("target_id").alias("sensor_id"),
                       reason.isNull().alias("accepted"), reason.alias("reason"),
                       F.when(reason.isNull(), value).alias("threshold"))
    applied = (results.where(F.col("accepted") & F.col("threshold").isNotNull())
               .groupBy("sensor_id")
               .agg(F.max_by("threshold", F.struct(*ORDER)).alias("_new"),
                    F.count(F.lit(1)).alias("patches")))
    snapshot = (t.sensor_device.join(applied, "sensor_id", "left")
                .select("sensor_id", "sensor_type", "dry_id",
                        F.coalesce("_new", "threshold").alias("threshold"),
                        F.coalesce("patches", F.lit(0).cast("bigint")).alias("patches"),
                        "created_at"))
    return snapshot, results


def apply_dryer_patches(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(new dryer table, request results): partial status and name updates."""
    kind = J.json_kind("_v", "status")
    req = t.parsed_requests(["dryer_patch"], _kind=kind, _status=J.json_string("_v", "status"),
                            _name=J.json_string("_v", "dry_name")).join(_callers(t), "caller", "left")
    status_kind, status, name = F.col("_kind"), F.col("_status"), F.col("_name")
    known = t.dryer.select(F.col("dry_id").alias("target_id"), F.lit(True).alias("_k"))
    j = req.join(known, "target_id", "left")
    status_given = ~status_kind.isin("missing", "null") & ~(F.coalesce(status, F.lit("x")) == "")
    reason = _first_failure(
        (~F.col("_caller_admin"), "FORBIDDEN"),
        (F.col("_k").isNull(), "NOT_FOUND"),
        (status_given & ~F.coalesce(status.isin(*DRYER_STATUSES), F.lit(False)),
         "VALIDATION_ERROR"))
    ok = reason.isNull()
    results = j.select("request_id", "ts", F.col("target_id").alias("dry_id"),
                       ok.alias("accepted"), reason.alias("reason"),
                       F.when(ok & status_given, status).alias("new_status"),
                       F.when(ok & (F.length(name) > 0), name).alias("new_name"))
    o = F.struct(*ORDER)
    applied = (results.where(F.col("accepted")).groupBy("dry_id")
               .agg(F.max_by("new_status", F.when(F.col("new_status").isNotNull(), o))
                    .alias("_status"),
                    F.max_by("new_name", F.when(F.col("new_name").isNotNull(), o)).alias("_name"),
                    F.count(F.lit(1)).alias("patches")))
    snapshot = (t.dryer.join(applied, "dry_id", "left")
                .select("dry_id", F.coalesce("_name", "dry_name").alias("dry_name"),
                        F.coalesce("_status", "status").alias("status"), "area_id",
                        F.coalesce("patches", F.lit(0).cast("bigint")).alias("patches"),
                        "created_at"))
    return snapshot, results


def insert_plant_rows(t: Tables) -> DataFrame:
    """Validate bulk create requests for dryers, sensors and devices and apply defaults."""
    req = _with_caller(t.requests("dryer_create", "sensor_create", "control_create")
                       .withColumn("_v", J.parse_body()), t)
    entity = F.regexp_replace("action", "_create$", "")
    v = "_v"
    area = json_id(v, "area_id")
    parent = F.when(entity == "dryer", area).otherwise(F.col("target_id"))
    status_kind = J.json_kind(v, "status")
    status = J.json_string(v, "status")
    threshold_kind = J.json_kind(v, "threshold")
    threshold = J.json_numeric(v, "threshold")
    stype = J.json_string(v, "sensor_type")
    ctype = J.json_string(v, "control_type")
    dname = J.json_string(v, "dry_name")
    cname = J.json_string(v, "control_name")
    req = req.select("request_id", "caller", "_caller_admin", entity.alias("entity"),
                     parent.alias("parent_id"), status_kind.alias("_sk"), status.alias("_status"),
                     threshold_kind.alias("_tk"), threshold.alias("_threshold"),
                     stype.alias("_stype"), ctype.alias("_ctype"), dname.alias("_dname"),
                     cname.alias("_cname"), F.coalesce(J.json_truthy(v, "area_id"), F.lit(False))
                     .alias("_area_truthy"))
    areas = t.area.select(F.col("area_id").alias("parent_id"), F.lit(True).alias("_area_known"))
    dryers = t.dryer.select(F.col("dry_id").alias("parent_id"), F.lit(True).alias("_dryer_known"))
    j = req.join(areas, "parent_id", "left").join(dryers, "parent_id", "left")
    e = F.col("entity")
    has_status = F.col("_sk") != "missing"
    bad_dryer = ((e == "dryer") & ((F.coalesce(F.length("_dname"), F.lit(0)) == 0)
                                   | ~F.col("_area_truthy")
                                   | (has_status & ~F.coalesce(
                                       F.col("_status").isin(*DRYER_STATUSES), F.lit(False)))))
    bad_sensor = ((e == "sensor") & (~F.coalesce(F.col("_stype").isin(*SENSOR_TYPES), F.lit(False))
                                     | (~F.col("_tk").isin("missing", "null")
                                        & F.col("_threshold").isNull())))
    bad_control = ((e == "control") & (~F.coalesce(F.col("_ctype").isin(*CONTROL_TYPES),
                                                   F.lit(False))
                                       | (has_status & ~F.coalesce(
                                           F.col("_status").isin(*CONTROL_STATUSES),
                                           F.lit(False)))))
    parent_known = F.when(e == "dryer", F.col("_area_known")).otherwise(F.col("_dryer_known"))
    reason = _first_failure((~F.col("_caller_admin"), "FORBIDDEN"),
                            (bad_dryer | bad_sensor | bad_control, "VALIDATION_ERROR"),
                            (parent_known.isNull(), "NOT_FOUND"))
    ok = reason.isNull()
    name = (F.when(e == "dryer", F.col("_dname")).when(e == "control", F.col("_cname")))
    default_status = F.when(e == "dryer", F.lit("Idle")).when(e == "control", F.lit("inactive"))
    return j.select(
        "request_id", "entity", "parent_id", ok.alias("accepted"), reason.alias("reason"),
        F.when(ok, F.when(F.length(name) > 0, name)).alias("name"),
        F.when(ok, F.when(e == "sensor", F.col("_stype")).when(e == "control", F.col("_ctype")))
        .alias("kind"),
        F.when(ok & (e != "sensor"), F.coalesce(F.when(has_status, F.col("_status")),
                                                default_status)).alias("status"),
        F.when(ok & (e == "sensor"), F.col("_threshold")).alias("threshold"))


def delete_plant_rows(t: Tables) -> DataFrame:
    """Bulk deletes of sensors, devices and dryers, each wholly or not at all.

    Dependencies between requests are resolved in (ts, request_id) order
    without a loop: a sensor or device is taken by its first acceptable
    request unless its dryer went first; a dryer is taken by its first
    acceptable request made after every referenced sensor and device of it
    was itself taken.
    """
    req = _with_caller(t.requests("sensor_delete", "control_delete", "dryer_delete"), t)
    req = req.select("request_id", "target_id", "_caller_admin",
                     F.regexp_replace("action", "_delete$", "").alias("entity"),
                     F.struct(*ORDER).alias("_o"))
    log = t.plant_log
    sensor_logs = (log.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
                   .agg(F.count(F.lit(1)).alias("_logs")))
    control_logs = (log.where(F.col("control_id").isNotNull()).groupBy("control_id")
                    .agg(F.count(F.lit(1)).alias("_logs")))
    conds = t.policy_condition.select("sensor_id").distinct().withColumn("_has_cond", F.lit(True))
    control_refs = (t.phase_action.select("control_id")
                    .unionByName(t.policy_action.select("control_id")).distinct()
                    .withColumn("_has_ref", F.lit(True)))
    sensors = (t.sensor_device.select("sensor_id", "dry_id")
               .join(sensor_logs, "sensor_id", "left").join(conds, "sensor_id", "left")
               .select(F.lit("sensor").alias("entity"), F.col("sensor_id").alias("target_id"),
                       "dry_id", F.coalesce("_logs", F.lit(0)).alias("_logs"),
                       F.coalesce("_has_cond", F.lit(False)).alias("_blocked"),
                       (F.coalesce("_logs", F.lit(0)) > 0).alias("_logs_ref")))
    controls = (t.control_device.select("control_id", "dry_id")
                .join(control_logs, "control_id", "left").join(control_refs, "control_id", "left")
                .select(F.lit("control").alias("entity"), F.col("control_id").alias("target_id"),
                        "dry_id", F.coalesce("_logs", F.lit(0)).alias("_logs"),
                        F.lit(False).alias("_blocked"),
                        ((F.coalesce("_logs", F.lit(0)) > 0)
                         | F.coalesce("_has_ref", F.lit(False))).alias("_logs_ref")))
    items = sensors.unionByName(controls)
    # first acceptable request of each sensor and device (before any dryer rule)
    first_take = (req.where(F.col("_caller_admin") & (F.col("entity") != "dryer"))
                  .join(items.where(~F.col("_blocked")), ["entity", "target_id"])
                  .groupBy("entity", "target_id").agg(F.min("_o").alias("_first")))
    items = items.join(first_take, ["entity", "target_id"], "left")
    referenced = (items.where(F.col("_logs_ref") | F.col("_blocked"))
                  .groupBy("dry_id")
                  .agg(F.max(F.when(~F.col("_blocked"), F.col("_first"))).alias("_refs_cleared"),
                       F.sum(F.when(F.col("_blocked") | F.col("_first").isNull(), 1)
                             .otherwise(0)).alias("_never")))
    runs = (t.batch_run.groupBy("dry_id")
            .agg(F.count(F.lit(1)).alias("_runs"),
                 F.sum(F.when(F.col("status") == "running", 1).otherwise(0)).alias("_running")))
    grants = (t.user_scope.where(F.col("dry_id").isNotNull()).select("dry_id").distinct()
              .withColumn("_granted", F.lit(True)))
    dryers = (t.dryer.select("dry_id").join(runs, "dry_id", "left").join(grants, "dry_id", "left")
              .join(referenced, "dry_id", "left")
              .select(F.col("dry_id").alias("target_id"), F.lit("dryer").alias("entity"),
                      F.coalesce("_running", F.lit(0)).alias("_running"),
                      (F.coalesce("_runs", F.lit(0)) > 0).alias("_has_runs"),
                      F.coalesce("_granted", F.lit(False)).alias("_granted"),
                      F.coalesce("_never", F.lit(0)).alias("_never"), "_refs_cleared"))
    dryer_req = req.where(F.col("entity") == "dryer").join(dryers, ["entity", "target_id"])
    dryer_ok = (F.col("_caller_admin") & (F.col("_running") == 0) & ~F.col("_has_runs")
                & ~F.col("_granted") & (F.col("_never") == 0)
                & (F.col("_refs_cleared").isNull() | (F.col("_o") > F.col("_refs_cleared"))))
    taken = (dryer_req.where(dryer_ok).groupBy(F.col("target_id").alias("dry_id"))
             .agg(F.min("_o").alias("_dryer_taken")))
    item_view = items.join(taken, "dry_id", "left").select(
        "entity", "target_id", "_logs", "_blocked", "_first",
        F.col("_dryer_taken").alias("_taken_item"))
    dryer_view = (dryers.join(taken.withColumnRenamed("dry_id", "target_id"), "target_id", "left")
                  .select("entity", "target_id", "_running",
                          F.col("_dryer_taken").alias("_taken_dryer"),
                          F.lit(True).alias("_is_dryer_row")))
    j = (req.join(item_view, ["entity", "target_id"], "left")
         .join(dryer_view, ["entity", "target_id"], "left")
         .withColumn("_dryer_taken", F.coalesce("_taken_item", "_taken_dryer")))
    e = F.col("entity")
    known = F.when(e == "dryer", F.col("_is_dryer_row").isNotNull()).otherwise(
        F.col("_blocked").isNotNull())
    after_dryer = F.col("_dryer_taken").isNotNull() & (F.col("_o") > F.col("_dryer_taken"))
    again = (e != "dryer") & F.col("_first").isNotNull() & (F.col("_o") > F.col("_first"))
    accepted_item = (e != "dryer") & (F.col("_o") == F.col("_first"))
    reason = _first_failure(
        (~F.col("_caller_admin"), "FORBIDDEN"),
        (~known | after_dryer | again, "NOT_FOUND"),
        ((e == "dryer") & (F.col("_running") > 0), "CONFLICT"),
        ((e == "dryer") & ~(F.col("_o") == F.col("_dryer_taken")), "CONFLICT"),
        ((e != "dryer") & ~F.coalesce(accepted_item, F.lit(False)), "CONFLICT"))
    ok = reason.isNull()
    return j.select("request_id", "entity", "target_id", ok.alias("accepted"),
                    reason.alias("reason"),
                    F.when(ok & (e != "dryer"), F.col("_logs")).otherwise(F.lit(0))
                    .cast("bigint").alias("removed_log_rows"))


def load_recipe_documents(t: Tables) -> DataFrame:
    """Check each recipe document whole: phases present, phase orders unique,
    durations and action types valid, every action's device known."""
    docs = t.recipe_doc.select("recipe_id", F.coalesce("phases", F.array()).alias("ph"))
    actions = F.flatten(F.transform("ph", lambda p: F.coalesce(p["actions"], F.array())))
    unknown = (t.phase_action.join(t.control_device.select("control_id"), "control_id",
                                   "left_anti")
               .select("recipe_id").distinct().withColumn("_unknown", F.lit(True)))
    j = docs.join(unknown, "recipe_id", "left")
    orders = F.transform("ph", lambda p: p["phase_order"])
    bad_duration = F.exists("ph", lambda p: p["duration_seconds"].isNull()
                            | (p["duration_seconds"] < 0))
    bad_type = F.exists(actions, lambda a: ~F.coalesce(a["action_type"].isin(*ACTION_TYPES),
                                                       F.lit(False)))
    reason = _first_failure((F.size("ph") == 0, "VALIDATION_ERROR"),
                            (F.size(F.array_distinct(orders)) < F.size(orders), "CONFLICT"),
                            (bad_duration | bad_type, "VALIDATION_ERROR"),
                            (F.col("_unknown").isNotNull(), "NOT_FOUND"))
    return j.select("recipe_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.size("ph").alias("phases"), F.size(actions).alias("actions"))


def export_requests(t: Tables) -> DataFrame:
    """Record report export requests: who asked for which report in which format."""
    req = _with_caller(t.requests("report_export").withColumn("_v", J.parse_body()), t)
    rtype = J.json_string("_v", "report_type")
    fmt = J.json_string("_v", "file_format")
    # get_json_object keeps the keys in the order they were sent
    filters = F.when(~J.json_kind("_v", "filters").isin("missing", "null"),
                     F.get_json_object("body", "$.filters"))
    reason = _first_failure(
        (~F.col("_caller_active"), "FORBIDDEN"),
        (~F.coalesce(rtype.isin(*REPORT_TYPES), F.lit(False))
         | ~F.coalesce(fmt.isin(*FILE_FORMATS), F.lit(False)), "VALIDATION_ERROR"),
        ((rtype == "performance") & ~F.col("_caller_admin"), "FORBIDDEN"))
    return req.select("request_id", F.col("caller").alias("app_user_id"),
                      rtype.alias("report_type"), fmt.alias("file_format"),
                      filters.alias("filter_json"), F.col("ts").alias("created_at"),
                      reason.isNull().alias("accepted"), reason.alias("reason"))


def list_exports(t: Tables, exports: DataFrame, user: DataFrame) -> DataFrame:
    """Export records the user in one-row frame ``user`` may see: their own, or all for an admin."""
    u = user.join(t.app_user.select("app_user_id", "is_admin"), "app_user_id")
    acc = exports.where(F.col("accepted"))
    own = acc.join(u.where(~F.col("is_admin")).select("app_user_id"), "app_user_id", "left_semi")
    everything = acc.join(u.where(F.col("is_admin")).select(), how="left_semi")
    return (own.unionByName(everything)
            .select("request_id", "report_type", "file_format", "filter_json", "created_at"))

