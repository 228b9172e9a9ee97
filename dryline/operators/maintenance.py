"""Plant upkeep jobs: dryer downtime, the partitioned log archive, nested run
detail and the rule check of every stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline import schemas as S
from dryline.functions.time import micros, utc_date
from dryline.operators import phases, telemetry
from dryline.sources.tables import Tables


def dryer_downtime(t: Tables, period_start: Column, period_end: Column) -> DataFrame:
    """Per dryer: time in the period covered by runs (overlaps once), idle time and
    its longest stretch without a run."""
    p0, p1 = micros(period_start), micros(period_end)
    iv = (t.batch_run.where(F.col("start_time").isNotNull())
          .select("dry_id", F.greatest(micros("start_time"), p0).alias("s"),
                  F.least(F.coalesce(micros("end_time"), p1), p1).alias("e"))
          .where(F.col("s") < F.col("e")))
    order = Window.partitionBy("dry_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("e").over(order), p0)
    spans = iv.select("dry_id", "e",
                      F.greatest(F.lit(0), F.col("e") - F.greatest(F.col("s"), reach)).alias("_new"),
                      F.greatest(F.lit(0), F.col("s") - reach).alias("_gap"))
    per = (spans.groupBy("dry_id")
           .agg(F.sum("_new").alias("_busy"), F.max("_gap").alias("_gap"),
                F.max("e").alias("_last")))
    length = (p1 - p0).cast("double")
    busy = F.coalesce(F.col("_busy"), F.lit(0)).cast("double")
    tail = F.when(F.col("_last").isNull(), p1 - p0).otherwise(p1 - F.col("_last"))
    longest = F.greatest(F.coalesce(F.col("_gap"), F.lit(0)), tail).cast("double")
    return (t.dryer.select("dry_id").join(per, "dry_id", "left")
            .select("dry_id", (busy / 1e6).alias("busy_seconds"),
                    ((length - busy) / 1e6).alias("idle_seconds"),
                    (longest / 1e6).alias("longest_gap_seconds")))


def archive_plant_log(t: Tables, path: str) -> DataFrame:
    """Write the log partitioned by UTC day; a rerun overwrites only the days it
    writes, so every row is stored once. Returns the per-day summary of what
    the archive holds."""
    (t.plant_log.withColumn("log_date", utc_date("created_at"))
     .hint("rebalance", "log_date")  # a day that holds much of the log is split
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(path))
    stored = t.spark.read.parquet(path)
    return (stored.groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("log_rows"), F.min("log_id").alias("first_log_id"),
                 F.max("log_id").alias("last_log_id")))


def batch_detail(t: Tables, as_of: Column) -> DataFrame:
    """Each run as one nested record: recipe phases, its dryer's devices, its
    dryer's sensors with latest values, and its scheduled-phase progress."""
    timelines = phases.recipe_timelines(t).select("recipe_id", F.col("timeline").alias("phases"))
    controls = (t.control_device.groupBy("dry_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "control_id", "control_name", "control_type", "status"))).alias("controls")))
    sensors = (telemetry.sensor_status(t).groupBy("dry_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "sensor_id", "sensor_type", "threshold", "last_value", "updated_at"))).alias("sensor_data")))
    progress = phases.batch_progress(t, as_of).select(
        "batch_id", F.struct("elapsed_seconds", "phase_id", "phase_order", "total_duration_seconds",
                             "phase_remaining_seconds", "total_remaining_seconds")
        .alias("scheduled_phase_info"))
    return (t.batch_run.join(timelines, "recipe_id", "left")
            .join(controls, "dry_id", "left").join(sensors, "dry_id", "left")
            .join(progress, "batch_id", "left")
            .select("batch_id", "status", "operation_mode", "dry_id", "recipe_id", "fruit_id",
                    "app_user_id", "start_time", "end_time", "elapsed_seconds",
                    "threshold_enabled", "is_customize", "scheduled_delay_seconds", "scheduled_start_time",
                    "created_at", F.coalesce("phases", F.array()).alias("phases"),
                    F.coalesce("controls", F.array()).alias("controls"),
                    F.coalesce("sensor_data", F.array()).alias("sensor_data"),
                    "scheduled_phase_info"))


# Columns the plant's schema declares NOT NULL (keys are checked as unique keys).
REQUIRED = {
    "area": ["area_name"],
    "dryer": ["dry_name", "status", "area_id"],
    "sensor_device": ["sensor_type", "dry_id"],
    "control_device": ["control_type", "status", "dry_id"],
    "feed_map": ["broker", "username", "feed"],
    "recipe_doc": ["recipe_name", "recipe_type", "fruit_id", "fruit_name"],
    "policy_rule": ["policy_type", "policy_name", "phase_id"],
    "app_user": ["app_user_name", "email", "is_admin", "is_active"],
    "batch_run": ["status", "operation_mode", "dry_id", "fruit_id", "recipe_id", "app_user_id"],
    "plant_log": ["log_style", "message", "created_at"],
}
KEYS = {"area": "area_id", "dryer": "dry_id", "sensor_device": "sensor_id",
        "control_device": "control_id", "recipe_doc": "recipe_id", "policy_rule": "policy_id",
        "app_user": "app_user_id", "batch_run": "batch_id", "plant_log": "log_id"}
DOMAINS = {
    ("dryer", "status"): S.DRYER_STATUSES,
    ("sensor_device", "sensor_type"): S.SENSOR_TYPES,
    ("control_device", "control_type"): S.CONTROL_TYPES,
    ("control_device", "status"): S.CONTROL_STATUSES,
    ("batch_run", "status"): S.BATCH_STATUSES,
    ("batch_run", "operation_mode"): S.OPERATION_MODES,
    ("plant_log", "log_style"): S.LOG_STYLES,
    ("policy_condition", "cp_operator"): S.CP_OPERATORS,
    ("policy_action", "action_type"): S.ACTION_TYPES,
    ("phase_action", "action_type"): S.ACTION_TYPES,
}
# Lists stored inside other tables: the table that holds them and their own key.
PARTS = {"policy_condition": ("policy_rule", "condition_id"), "policy_action": ("policy_rule", "action_id"),
         "phase_action": ("recipe_doc", "action_id"), "user_scope": ("app_user", "scope_id")}


def _issue(df: DataFrame, table: str, key: Column, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), key.cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _key_of(name: str) -> Column:
    """What identifies a row of a table or of a list inside one."""
    if name == "feed_map":
        return F.concat_ws("/", F.col("broker"), F.col("feed"))
    return F.col(PARTS[name][1] if name in PARTS else KEYS[name])


def row_issues(df: DataFrame, name: str) -> DataFrame:
    """Rows that break a required, domain, length or grant rule of table ``name``: all rules are
    tested in one pass over ``df``, and only rows with a fault give any output."""
    rules = [("required", c, F.col(c).isNull()) for c in REQUIRED.get(name, [])]
    if name in KEYS:
        rules.append(("required", KEYS[name], F.col(KEYS[name]).isNull()))
    rules += [("domain", c, ~F.col(c).isin(*values)) for (owner, c), values in DOMAINS.items() if owner == name]
    rules += [("length", c, F.length(c) > limit) for c, limit in S.MAX_LENGTHS.get(name, {}).items()]
    if name == "user_scope":
        rules.append(("grant", "area_id/dry_id", F.col("area_id").isNull() == F.col("dry_id").isNull()))
    broken = F.array_compact(F.array(*[
        F.when(fault, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
        for rule, column, fault in rules]))
    return (df.select(_key_of(name).cast("string").alias("row_key"), F.explode(broken).alias("broken"))
            .select(F.lit(PARTS.get(name, [name])[0]).alias("table_name"), "row_key", "broken.*"))


def validate_plant_tables(t: Tables) -> DataFrame:
    """Rows of the stored tables that break a required, domain, length,
    uniqueness, reference or grant rule: (table_name, row_key, rule, column_name)."""
    checks = [row_issues(getattr(t, name), name) for name in [*REQUIRED, *PARTS]]
    for table, key in KEYS.items():
        dup = getattr(t, table).groupBy(key).count().where(F.col("count") > 1)
        checks.append(_issue(dup, table, F.col(key), "unique", key))
    email = t.app_user.groupBy("email").count().where(F.col("count") > 1)
    checks.append(_issue(email, "app_user", F.col("email"), "unique", "email"))
    names = (t.recipe_doc.groupBy("fruit_name").agg(F.countDistinct("fruit_id").alias("n"))
             .where(F.col("n") > 1))
    checks.append(_issue(names, "recipe_doc", F.col("fruit_name"), "unique", "fruit_name"))
    orders = t.phase.groupBy("recipe_id", "phase_order").count().where(F.col("count") > 1)
    checks.append(_issue(orders, "recipe_doc", F.concat_ws("/", "recipe_id", "phase_order"),
                         "unique", "phase_order"))
    for view, key, table in ((t.phase, "phase_id", "recipe_doc"),
                             (t.phase_action, "action_id", "recipe_doc"),
                             (t.policy_condition, "condition_id", "policy_rule"),
                             (t.policy_action, "action_id", "policy_rule")):
        dup = view.groupBy(key).count().where(F.col("count") > 1)
        checks.append(_issue(dup, table, F.col(key), "unique", key))

    def dangling(df, col, target, target_col, table, key):
        ref = target.select(F.col(target_col).alias("_ref")).distinct()
        bad = df.where(F.col(col).isNotNull()).join(ref, F.col(col) == F.col("_ref"), "left_anti")
        return _issue(bad, table, key, "reference", col)

    refs = [
        (t.dryer, "area_id", t.area, "area_id", "dryer", F.col("dry_id")),
        (t.sensor_device, "dry_id", t.dryer, "dry_id", "sensor_device", F.col("sensor_id")),
        (t.control_device, "dry_id", t.dryer, "dry_id", "control_device", F.col("control_id")),
        (t.feed_map, "sensor_id", t.sensor_device, "sensor_id", "feed_map", _key_of("feed_map")),
        (t.feed_map, "dry_id", t.dryer, "dry_id", "feed_map", _key_of("feed_map")),
        (t.policy_rule, "phase_id", t.phase, "phase_id", "policy_rule", F.col("policy_id")),
        (t.policy_condition, "sensor_id", t.sensor_device, "sensor_id", "policy_rule",
         F.col("condition_id")),
        (t.policy_action, "control_id", t.control_device, "control_id", "policy_rule",
         F.col("action_id")),
        (t.phase_action, "control_id", t.control_device, "control_id", "recipe_doc",
         F.col("action_id")),
        (t.user_scope, "area_id", t.area, "area_id", "app_user", F.col("scope_id")),
        (t.user_scope, "dry_id", t.dryer, "dry_id", "app_user", F.col("scope_id")),
        (t.batch_run, "dry_id", t.dryer, "dry_id", "batch_run", F.col("batch_id")),
        (t.batch_run, "recipe_id", t.recipe_doc, "recipe_id", "batch_run", F.col("batch_id")),
        (t.batch_run, "fruit_id", t.recipe_doc, "fruit_id", "batch_run", F.col("batch_id")),
        (t.batch_run, "app_user_id", t.app_user, "app_user_id", "batch_run", F.col("batch_id")),
        (t.plant_log, "batch_id", t.batch_run, "batch_id", "plant_log", F.col("log_id")),
        (t.plant_log, "sensor_id", t.sensor_device, "sensor_id", "plant_log", F.col("log_id")),
        (t.plant_log, "control_id", t.control_device, "control_id", "plant_log", F.col("log_id")),
        (t.plant_log, "app_user_id", t.app_user, "app_user_id", "plant_log", F.col("log_id")),
    ]
    checks.extend(dangling(*r) for r in refs)
    return reduce(DataFrame.unionByName, checks)
