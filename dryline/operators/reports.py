"""Dashboard and report aggregations over runs, devices and the event log.

Every report is one declarative plan: conditional sums in a single hash
aggregation (partial aggregation happens before the shuffle), with dimension
tables joined after the fact table is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline.functions.time import (MICROS_PER_DAY, floor_to, seconds_between, utc_date,
                                    utc_hour, utc_weekday)
from dryline.operators import scope
from dryline.sources.tables import Tables


def count_when(cond) -> F.Column:
    """Number of rows meeting ``cond`` (0 over rows, NULL over no rows)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def operations_report(t: Tables) -> DataFrame:
    """Per UTC creation date: runs created, and those now completed, failed, aborted."""
    status = F.col("status")
    return (t.batch_run.groupBy(utc_date("created_at").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("total_batches"),
                 count_when(status == "completed").alias("completed_batches"),
                 count_when(status == "failed").alias("failed_batches"),
                 count_when(status == "aborted").alias("aborted_batches")))


def incident_report(t: Tables) -> DataFrame:
    """Per UTC log date: rule trigger rows (skipped evaluations included) and device actions."""
    style = F.col("log_style")
    return (t.plant_log.groupBy(utc_date("created_at").alias("report_date"))
            .agg(count_when(style == "sensor_trigger").alias("threshold_triggers"),
                 count_when(style == "device_action").alias("device_actions")))


def device_utilization(t: Tables, visible: DataFrame | None = None) -> DataFrame:
    """Rule-driven activations and deactivations per device, of all dryers or the ``visible`` ones.

    Only policy action messages carry an arrow (``-> active``), so manual,
    phase and direct actions count nowhere.
    """
    msg = F.col("message")
    counts = (t.plant_log.where((F.col("log_style") == "device_action")
                                & F.col("control_id").isNotNull())
              .groupBy("control_id")
              .agg(count_when(msg.contains("-> active")).alias("activate_count"),
                   count_when(msg.contains("-> inactive")).alias("deactivate_count")))
    controls = t.control_device if visible is None else scope.keep_visible(t.control_device, visible, "dry_id")
    return (controls.select("control_id", "control_name", "control_type")
            .join(counts, "control_id", "left")
            .select("control_id", "control_name", "control_type",
                    _zero("activate_count"), _zero("deactivate_count")))


def quality_report(t: Tables, visible: DataFrame | None = None) -> DataFrame:
    """Per run, of all dryers or the ``visible`` ones: mean logged temperature and humidity
    values carried by rows tagged with the run, and its manual device actions."""
    log = (t.plant_log.where(F.col("batch_id").isNotNull())
           .join(t.sensor_device.select("sensor_id", "sensor_type"), "sensor_id", "left"))
    typ = F.col("sensor_type")
    per_batch = (log.groupBy("batch_id")
                 .agg(F.avg(F.when(typ == "temperature", F.col("value"))).alias("avg_temperature"),
                      F.avg(F.when(typ == "humidity", F.col("value"))).alias("avg_humidity"),
                      count_when((F.col("log_style") == "device_action")
                                 & F.col("message").startswith("Manual action"))
                      .alias("manual_actions")))
    runs = t.batch_run if visible is None else scope.keep_visible(t.batch_run, visible, "dry_id")
    return (runs.select("batch_id", "dry_id")
            .join(per_batch, "batch_id", "left")
            .select("batch_id", "dry_id", "avg_temperature", "avg_humidity",
                    _zero("manual_actions")))


def performance_report(t: Tables) -> DataFrame:
    """Per dryer: runs, completed runs and the mean duration of runs having both
    times, rounded half away from zero."""
    dur = seconds_between("start_time", "end_time")
    per_dryer = (t.batch_run.groupBy("dry_id")
                 .agg(F.count(F.lit(1)).alias("total_batches"),
                      count_when(F.col("status") == "completed").alias("completed_batches"),
                      F.avg(dur).alias("_avg")))
    return (t.dryer.select("dry_id", "dry_name")
            .join(per_dryer, "dry_id", "left")
            .select("dry_id", "dry_name", _zero("total_batches"), _zero("completed_batches"),
                    F.round("_avg", 0).cast("bigint").alias("avg_duration_seconds")))


def _log_counts_by_dryer(t: Tables) -> DataFrame:
    """Log rows and trigger rows per dryer, through each row's run."""
    return (t.plant_log.select("batch_id", "log_style").where(F.col("batch_id").isNotNull())
            .join(t.batch_run.select("batch_id", "dry_id"), "batch_id", "inner")
            .groupBy("dry_id")
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 count_when(F.col("log_style") == "sensor_trigger").alias("triggers")))


def dashboard_overview(t: Tables) -> DataFrame:
    """Per active user: dryer counts by status, run counts by status and the
    alert rate over the log rows the user can see.

    Everything is pre-aggregated per dryer first, so the per-user step sums
    small per-dryer rows instead of joining users to the log.
    """
    status = F.col("status")
    runs = (t.batch_run.groupBy("dry_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 count_when(status == "running").alias("running_b"),
                 count_when(status == "completed").alias("completed_b"),
                 count_when(status == "failed").alias("failed_b")))
    per_dryer = (t.dryer.select("dry_id", "status")
                 .join(runs, "dry_id", "left")
                 .join(_log_counts_by_dryer(t), "dry_id", "left"))
    per_user = (scope.accessible_dryers(t).join(per_dryer, "dry_id")
                .groupBy("app_user_id")
                .agg(count_when(status == "Running").alias("running_dryers"),
                     count_when(status == "Idle").alias("idle_dryers"),
                     count_when(status == "Maintenance").alias("maintenance_dryers"),
                     F.sum(F.coalesce("runs", F.lit(0))).alias("runs"),
                     F.sum(F.coalesce("running_b", F.lit(0))).alias("running_b"),
                     F.sum(F.coalesce("completed_b", F.lit(0))).alias("completed_b"),
                     F.sum(F.coalesce("failed_b", F.lit(0))).alias("failed_b"),
                     F.sum(F.coalesce("log_rows", F.lit(0))).alias("dryer_log_rows"),
                     F.sum(F.coalesce("triggers", F.lit(0))).alias("dryer_triggers")))
    trig = F.col("log_style") == "sensor_trigger"
    totals = t.plant_log.agg(
        F.count(F.lit(1)).alias("all_rows"), count_when(trig).alias("all_triggers"),
        count_when(F.col("batch_id").isNull()).alias("loose_rows"),
        count_when(F.col("batch_id").isNull() & trig).alias("loose_triggers"))
    users = scope.active_users(t).select("app_user_id", "is_admin")
    j = users.join(per_user, "app_user_id", "left").crossJoin(totals)
    has_dryers = F.col("running_dryers").isNotNull()
    admin = F.col("is_admin")
    rows = F.when(admin, F.col("all_rows")).otherwise(F.col("loose_rows") + F.col("dryer_log_rows"))
    trigs = F.when(admin, F.col("all_triggers")).otherwise(
        F.col("loose_triggers") + F.col("dryer_triggers"))
    rate = F.when(rows > 0, trigs / rows).otherwise(F.lit(0.0))
    zero = F.lit(0).cast("bigint")

    def runs_col(c):
        return F.when(F.col("runs") > 0, F.col(c)).cast("bigint")

    def with_access(value, empty):
        return F.when(has_dryers, value).otherwise(empty)

    return j.select(
        "app_user_id",
        with_access(F.col("running_dryers"), zero).cast("bigint").alias("running_dryers"),
        with_access(F.col("idle_dryers"), zero).cast("bigint").alias("idle_dryers"),
        with_access(F.col("maintenance_dryers"), zero).cast("bigint").alias("maintenance_dryers"),
        with_access(runs_col("running_b"), zero).alias("running_batches"),
        with_access(runs_col("completed_b"), zero).alias("completed_batches"),
        with_access(runs_col("failed_b"), zero).alias("failed_batches"),
        F.when(has_dryers | admin, rate)
        .otherwise(F.lit(0.0)).cast("double").alias("threshold_alert_rate"))


def alert_rate_by_dryer(t: Tables) -> DataFrame:
    """Per dryer: log rows of its runs, trigger rows among them and their ratio."""
    return (t.dryer.select("dry_id", "area_id")
            .join(_log_counts_by_dryer(t), "dry_id", "left")
            .select("dry_id", "area_id", _zero("log_rows"), _zero("triggers"))
            .withColumn("alert_rate", F.when(F.col("log_rows") > 0,
                                             F.col("triggers") / F.col("log_rows"))
                        .otherwise(F.lit(0.0))))


def alert_rate_by_area(t: Tables) -> DataFrame:
    """Per area: log rows of runs on its dryers, trigger rows among them and their ratio."""
    per_area = (_log_counts_by_dryer(t).join(t.dryer.select("dry_id", "area_id"), "dry_id")
                .groupBy("area_id")
                .agg(F.sum("log_rows").alias("log_rows"), F.sum("triggers").alias("triggers")))
    return (t.area.select("area_id", "area_name").join(per_area, "area_id", "left")
            .select("area_id", "area_name", _zero("log_rows"), _zero("triggers"))
            .withColumn("alert_rate", F.when(F.col("log_rows") > 0,
                                             F.col("triggers") / F.col("log_rows"))
                        .otherwise(F.lit(0.0))))


def alert_hourly_heatmap(t: Tables) -> DataFrame:
    """Trigger rows and all rows per (weekday, hour of day), all 168 cells."""
    spark = t.spark
    counts = (t.plant_log
              .groupBy(utc_weekday("created_at").alias("weekday"),
                       utc_hour("created_at").alias("hour_of_day"))
              .agg(count_when(F.col("log_style") == "sensor_trigger").alias("triggers"),
                   F.count(F.lit(1)).alias("log_rows")))
    cells = spark.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                    (F.col("id") % 24).cast("int").alias("hour_of_day"))
    return (F.broadcast(cells).join(counts, ["weekday", "hour_of_day"], "left")
            .select("weekday", "hour_of_day", _zero("triggers"), _zero("log_rows")))


def batch_status_shares(t: Tables) -> DataFrame:
    """Share of runs in each status within each area (runs of unknown dryers left out)."""
    counts = (t.batch_run.select("dry_id", "status")
              .join(t.dryer.select("dry_id", "area_id"), "dry_id")
              .groupBy("area_id", "status").agg(F.count(F.lit(1)).alias("runs")))
    area_total = F.sum("runs").over(Window.partitionBy("area_id"))
    return counts.withColumn("share", F.col("runs") / area_total)


def batch_duration_rollup(t: Tables) -> DataFrame:
    """Run counts and mean durations by fruit, by area, by dryer within area and overall,
    computed in one pass with grouping sets."""
    runs = (t.batch_run.join(t.dryer.select("dry_id", "area_id"), "dry_id", "left")
            .select("fruit_id", "area_id", "dry_id", "status",
                    seconds_between("start_time", "end_time").alias("dur")))
    g = runs.groupingSets([["fruit_id"], ["area_id"], ["area_id", "dry_id"], []],
                          "fruit_id", "area_id", "dry_id")
    out = g.agg(F.grouping_id("fruit_id", "area_id", "dry_id").alias("_gid"),
                F.count(F.lit(1)).alias("runs"),
                count_when(F.col("status") == "completed").alias("completed_runs"),
                F.avg("dur").alias("avg_duration_seconds"))
    # grouping_id bits: fruit_id (4), area_id (2), dry_id (1); a set bit means "not grouped".
    level = (F.when(F.col("_gid") == 3, F.lit("fruit"))
             .when(F.col("_gid") == 5, F.lit("area"))
             .when(F.col("_gid") == 4, F.lit("dryer"))
             .otherwise(F.lit("all")))
    return out.select(level.alias("grouping_level"), "fruit_id", "area_id", "dry_id", "runs",
                      "completed_runs", "avg_duration_seconds")


def period_completion_report(t: Tables) -> DataFrame:
    """Runs and completion rate per 8-hour shift (06:00, 14:00, 22:00), ISO week and
    month of creation; each run is expanded to its three periods in one scan."""
    created = F.col("created_at")
    month_start = F.timestamp_micros(
        F.unix_date(F.trunc(utc_date(created), "month")).cast("bigint") * F.lit(MICROS_PER_DAY))
    periods = F.array(
        F.struct(F.lit("shift").alias("grain"), floor_to(created, 8 * 3600, 6 * 3600).alias("p")),
        # 1970-01-05 was a Monday, four days after the epoch.
        F.struct(F.lit("week").alias("grain"), floor_to(created, 7 * 86400, 4 * 86400).alias("p")),
        F.struct(F.lit("month").alias("grain"), month_start.alias("p")))
    status = F.col("status")
    return (t.batch_run.select("status", F.explode(periods).alias("g"))
            .groupBy(F.col("g.grain").alias("grain"), F.col("g.p").alias("period_start"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 count_when(status == "completed").alias("completed"),
                 count_when(status == "aborted").alias("aborted"),
                 count_when(status == "failed").alias("failed"))
            .withColumn("completion_rate", F.col("completed") / F.col("runs")))


def user_audit_activity(t: Tables) -> DataFrame:
    """Daily audit rows per user, by audit kind."""
    style = F.col("log_style")
    return (t.plant_log.where(style.isin("audit_login", "audit_permission_change",
                                         "audit_config_change")
                              & F.col("app_user_id").isNotNull())
            .groupBy("app_user_id", utc_date("created_at").alias("activity_day"))
            .agg(count_when(style == "audit_login").alias("logins"),
                 count_when(style == "audit_permission_change").alias("permission_changes"),
                 count_when(style == "audit_config_change").alias("config_changes")))


def batch_run_summary(t: Tables) -> DataFrame:
    """One summary per run from its log rows: starts, pauses, phase entries,
    triggers, device actions and first and last event times."""
    style = F.col("log_style")
    per = (t.plant_log.where(F.col("batch_id").isNotNull())
           .groupBy("batch_id")
           .agg(count_when(style == "batch_start").alias("starts"),
                count_when(style == "batch_pause").alias("pauses"),
                count_when(style == "batch_resume").alias("resumes"),
                count_when((style == "batch_running")
                           & F.col("message").contains(" entered phase ")).alias("phase_entries"),
                count_when(style == "sensor_trigger").alias("triggers"),
                count_when(style == "device_action").alias("device_actions"),
                F.min("created_at").alias("first_event_at"),
                F.max("created_at").alias("last_event_at")))
    return (t.batch_run.select("batch_id", "dry_id", "recipe_id", "status")
            .join(per, "batch_id", "left")
            .select("batch_id", "dry_id", "recipe_id", "status", _zero("starts"), _zero("pauses"),
                    _zero("resumes"), _zero("phase_entries"), _zero("triggers"),
                    _zero("device_actions"), "first_event_at", "last_event_at"))


def operator_daily_report(t: Tables) -> DataFrame:
    """Daily run and incident counts for every active user, limited to what each may see.

    Runs and log rows are counted per dryer and day first, so users meet those
    sums and never the log itself.
    """
    def count(condition: Column) -> Column:
        return F.count_if(condition).cast("bigint")

    zero = F.lit(0).cast("bigint")
    names = ("total_batches", "completed_batches", "failed_batches", "aborted_batches",
             "threshold_triggers", "device_actions")
    status, style = F.col("status"), F.col("log_style")
    runs = (t.batch_run.groupBy("dry_id", utc_date("created_at").alias("report_date"))
            .agg(F.count(F.lit(1)).alias(names[0]), count(status == "completed").alias(names[1]),
                 count(status == "failed").alias(names[2]), count(status == "aborted").alias(names[3]))
            .select("dry_id", "report_date", F.lit("run").alias("kind"), *names[:4],
                    zero.alias(names[4]), zero.alias(names[5])))
    per_run = (t.plant_log.groupBy("batch_id", utc_date("created_at").alias("report_date"))
               .agg(count(style == "sensor_trigger").alias(names[4]),
                    count(style == "device_action").alias(names[5])))
    logs = (per_run.join(t.batch_run.select("batch_id", "dry_id", F.lit(True).alias("_known")),
                         "batch_id", "left")
            .select("dry_id", "report_date",
                    F.when(F.col("batch_id").isNull(), F.lit("common"))
                    .when(F.col("_known"), F.lit("run")).otherwise(F.lit("unknown")).alias("kind"),
                    *[zero.alias(n) for n in names[:4]], names[4], names[5]))
    sums = [F.sum(n).alias(n) for n in names]
    days = runs.unionByName(logs).groupBy("dry_id", "report_date", "kind").agg(*sums)
    own = scope.operator_dryers(t).select("app_user_id", "dry_id").distinct()
    everything = scope.active_admins(t).select("app_user_id").crossJoin(
        days.groupBy("report_date").agg(*sums))
    common = own.select("app_user_id").distinct().crossJoin(
        days.where(F.col("kind") == "common").groupBy("report_date").agg(*sums))
    scoped = own.join(days.where(F.col("kind") == "run"), "dry_id").drop("dry_id", "kind")
    return (everything.unionByName(common).unionByName(scoped)
            .groupBy("app_user_id", "report_date").agg(*sums))
