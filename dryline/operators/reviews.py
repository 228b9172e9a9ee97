"""Reviews that tell a plant's managers what to tune: alarm conditions, devices that several
sources switch, access rights, and the dashboard's run figures for every filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline.functions import json as J
from dryline.functions.time import micros, utc_date
from dryline.operators import controls, scope
from dryline.operators.rules import compare
from dryline.session import written
from dryline.sources.tables import Tables

#: The dashboard's filters in the order in which a filter set names them.
DASHBOARD_FILTERS = ("report_date", "area_id", "dry_id", "fruit_id", "operation_mode")

#: What the target id of each request names; other requests concern no dryer.
REQUEST_TARGETS = {
    "dryer": ["dryer_patch", "dryer_delete", "sensor_create", "control_create"],
    "run": ["batch_start", "batch_pause", "batch_resume", "batch_abort", "batch_stop", "batch_threshold",
            "batch_schedule", "batch_control", "threshold_condition", "threshold_actions"],
    "device": ["control_execute", "control_delete"],
    "sensor": ["sensor_patch", "sensor_delete"],
}


def _count(condition: Column) -> Column:
    return F.count_if(condition).cast("bigint")


def dashboard_filter_cube(t: Tables) -> DataFrame:
    """Run figures for every combination of the dashboard's filters, one row per subset of
    filters and values found.

    The log is counted per run first and runs are summed per full combination, so the
    32 subsets are built from those sums and never from the log.
    """
    log = (t.plant_log.where(F.col("batch_id").isNotNull()).groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("log_rows"), _count(F.col("log_style") == "sensor_trigger").alias("triggers")))
    status, length = F.col("status"), micros("end_time") - micros("start_time")
    runs = (t.batch_run.join(t.dryer.select("dry_id", "area_id"), "dry_id", "left").join(log, "batch_id", "left")
            .groupBy(utc_date("created_at").alias("report_date"), *DASHBOARD_FILTERS[1:])
            .agg(F.count(F.lit(1)).alias("runs"),
                 *[_count(status == s).alias(f"{s}_runs") for s in ("running", "completed", "failed", "aborted")],
                 F.sum(length).alias("_length"), F.count(length).alias("_timed"),
                 F.coalesce(F.sum("log_rows"), F.lit(0)).alias("log_rows"),
                 F.coalesce(F.sum("triggers"), F.lit(0)).alias("triggers")))
    sums = [c for c in runs.columns if c not in DASHBOARD_FILTERS]
    cube = runs.cube(*DASHBOARD_FILTERS).agg(F.grouping_id().alias("_left_out"), *[F.sum(c).alias(c) for c in sums])
    names = [F.when(F.col("_left_out").bitwiseAND(F.lit(1 << (len(DASHBOARD_FILTERS) - 1 - k))) == 0, F.lit(name))
             for k, name in enumerate(DASHBOARD_FILTERS)]
    return cube.select(
        F.concat_ws(",", *names).alias("filter_set"), *DASHBOARD_FILTERS,
        "runs", "running_runs", "completed_runs", "failed_runs", "aborted_runs",
        (F.try_divide("_length", "_timed") / 1e6).alias("avg_duration_seconds"), "log_rows", "triggers",
        F.coalesce(F.try_divide("triggers", "log_rows"), F.lit(0.0)).alias("alert_rate"))


def _with_neighbours(rows: DataFrame, keys: list[str], order: list[str], previous: dict[str, str],
                     following: dict[str, str]) -> DataFrame:
    """Add columns of the row before (``previous``: new name to column) and after (``following``)
    in the order of each key; the first column of ``order`` is a timestamp.

    Each day of a key is scanned on its own and meets its neighbouring days through one row per
    day, so no key is ever sorted as a whole.
    """
    rows = rows.withColumn("_day", utc_date(order[0]))
    place = F.struct(*order)
    ends = rows.groupBy(*keys, "_day").agg(
        *[F.max_by(F.struct(c), place).alias(f"_last_{n}") for n, c in previous.items()],
        *[F.min_by(F.struct(c), place).alias(f"_first_{n}") for n, c in following.items()])
    days = Window.partitionBy(*keys).orderBy("_day")
    ends = ends.select(*keys, "_day", *[F.lag(f"_last_{n}").over(days).alias(f"_day_{n}") for n in previous],
                       *[F.lead(f"_first_{n}").over(days).alias(f"_day_{n}") for n in following])
    inside = Window.partitionBy(*keys, "_day").orderBy(*order)
    near = {n: F.lag(F.struct(c)).over(inside) for n, c in previous.items()}
    near |= {n: F.lead(F.struct(c)).over(inside) for n, c in following.items()}
    wanted = previous | following
    return (rows.join(ends, [*keys, "_day"])
            .select(*rows.columns, *[F.coalesce(near[n], F.col(f"_day_{n}"))[c].alias(n) for n, c in wanted.items()])
            .drop("_day"))


def alarm_chatter_report(t: Tables, accepted: DataFrame, period_end: Column) -> DataFrame:
    """How often and how long each policy condition held on its sensor's ``accepted`` readings.

    An episode is an unbroken row of readings on which the condition holds, up to the next
    reading or the period's end. Only the readings that start or end an episode are ordered
    for each condition.
    """
    condition = ["policy_id", "condition_id"]
    watched = accepted.join(t.policy_condition.select("sensor_id").distinct(), "sensor_id", "left_semi")
    readings = written(_with_neighbours(watched.select("sensor_id", "ts", "seq", "value"), ["sensor_id"],
                                        ["ts", "seq"], {"before": "value"}, {"next_ts": "ts"}))
    rules = t.policy_condition.select(*condition, "sensor_id", F.col("value").alias("limit"), "cp_operator")
    end = micros(period_end)
    tested = (readings.join(rules, "sensor_id")
              .withColumn("holds", compare(F.col("cp_operator"), F.col("value"), F.col("limit")))
              .withColumn("held", compare(F.col("cp_operator"), F.col("before"), F.col("limit"))))
    lasting = F.coalesce(micros("next_ts"), end) - micros("ts")
    totals = tested.groupBy(*condition).agg(
        F.count(F.lit(1)).alias("readings"), _count(F.col("holds")).alias("holding_readings"),
        _count(F.col("holds") & ~F.col("held")).alias("episodes"),
        F.sum(F.when(F.col("holds"), lasting)).alias("_holding"))
    flips = _with_neighbours(tested.where(F.col("holds") != F.col("held")).select(*condition, "ts", "seq", "holds"),
                             condition, ["ts", "seq"], {}, {"until": "ts"})
    longest = (flips.where("holds").groupBy(*condition)
               .agg(F.max(F.coalesce(micros("until"), end) - micros("ts")).alias("_longest")))
    zero = F.lit(0).cast("bigint")
    return (rules.join(totals, condition, "left").join(longest, condition, "left")
            .select(*condition, "sensor_id", *[F.coalesce(c, zero).alias(c) for c in
                                               ("readings", "holding_readings", "episodes")],
                    (F.coalesce("_holding", zero) / 1e6).alias("holding_seconds"),
                    (F.coalesce("_longest", zero) / 1e6).alias("longest_episode_seconds")))


def device_override_report(t: Tables, policy_actions: DataFrame, phase_actions: DataFrame) -> DataFrame:
    """Per device: commands by source, status changes, and overrides, the changes made right
    after a command of another source.

    Commands of all sources are replayed together, by time, source and the source's own ids.
    """
    def commands(df: DataFrame, source: str | Column, ts: str, status: Column, *ids: str) -> DataFrame:
        source = F.lit(source) if isinstance(source, str) else source
        places = [F.col(c).cast("bigint") for c in ids] + [F.lit(0).cast("bigint")] * (3 - len(ids))
        order = F.struct(source.alias("source"), *[p.alias(f"id{k}") for k, p in enumerate(places)])
        return df.select(order.alias("request_id"), "control_id", F.col(ts).alias("ts"), source.alias("source"),
                         status.alias("set_to"))

    switched = F.when(F.col("action_type") == "activate", F.lit("active")).otherwise(F.lit("inactive"))
    entered = phase_actions.where(F.col("applied") & F.col("entered_at").isNotNull())
    every = written(reduce(DataFrame.unionByName, [
        commands(policy_actions, "policy", "ts", F.col("status"), "seq", "policy_id", "action_id"),
        commands(entered, "phase", "entered_at", switched, "batch_id", "action_id"),
        commands(controls.operator_commands(t), F.col("source"), "ts", F.col("set_to"), "request_id")]))
    history = _with_neighbours(written(controls.replay_commands(every)), ["control_id"], ["ts", "request_id"],
                               {"status_before": "status", "source_before": "source"}, {})
    source, changed = F.col("source"), F.col("status") != F.coalesce("status_before", F.lit("inactive"))
    counts = [f"{s}_commands" for s in ("policy", "phase", "manual", "execute")] + ["status_changes", "overrides"]
    per_device = history.groupBy("control_id").agg(
        *[_count(source == c.removesuffix("_commands")).alias(c) for c in counts[:4]],
        _count(changed).alias("status_changes"),
        _count(changed & (source != F.col("source_before"))).alias("overrides"),
        F.max_by("status", F.struct("ts", "request_id")).alias("final_status"))
    return (t.control_device.select("control_id", "dry_id").join(per_device, "control_id", "left")
            .select("control_id", "dry_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
                    F.coalesce("final_status", F.lit("inactive")).alias("final_status")))


def requests_by_dryer(t: Tables) -> DataFrame:
    """Distinct requests that concern a known dryer, as (request_id, ts, caller, dry_id)."""
    kind = F.lit(None).cast("string")
    for name, actions in REQUEST_TARGETS.items():
        kind = F.when(F.col("action").isin(actions), F.lit(name)).otherwise(kind)
    known = ["batch_create", *[a for actions in REQUEST_TARGETS.values() for a in actions]]
    asked = t.parsed_requests(known, body_dryer=controls.json_id("_v", "dry_id")).withColumn("kind", kind)
    owners = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("kind"), F.col(key).alias("target_id"), F.col("dry_id").alias("owner"))
        for name, rows, key in (("run", t.batch_run, "batch_id"), ("device", t.control_device, "control_id"),
                                ("sensor", t.sensor_device, "sensor_id"))])
    dryer = (F.when(F.col("action") == "batch_create", F.col("body_dryer"))
             .when(F.col("kind") == "dryer", F.col("target_id")).otherwise(F.col("owner")))
    return (asked.join(owners, ["kind", "target_id"], "left")
            .select("request_id", "ts", "caller", dryer.alias("dry_id"))
            .join(t.dryer.select("dry_id"), "dry_id", "left_semi"))


def access_usage_review(t: Tables) -> DataFrame:
    """Per user without admin rights and dryer: whether they may use it, how often they did,
    and how many of their requests they had no right to send at the time."""
    people = t.app_user.where(~F.col("is_admin")).select(F.col("app_user_id").alias("caller"))
    sent = scope.with_access_at(requests_by_dryer(t.with_floor_requests()).join(people, "caller", "left_semi"),
                                t, "caller", "dry_id", "ts")
    used = (sent.groupBy(F.col("caller").alias("app_user_id"), "dry_id")
            .agg(F.count(F.lit(1)).alias("requests"), _count(~F.col("has_access")).alias("requests_without_access"),
                 F.max(F.when(F.col("has_access"), F.col("ts"))).alias("last_used_at")))
    allowed = scope.operator_dryers(t).withColumn("has_access", F.lit(True))
    zero = F.lit(0).cast("bigint")
    return (used.join(allowed, ["app_user_id", "dry_id"], "full")
            .select("app_user_id", "dry_id", F.coalesce("has_access", F.lit(False)).alias("has_access"),
                    F.coalesce("requests", zero).alias("requests"),
                    F.coalesce("requests_without_access", zero).alias("requests_without_access"), "last_used_at"))
