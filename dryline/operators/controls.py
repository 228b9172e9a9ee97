"""Device control: manual commands inside runs, direct executes, the replayed
status history, on/off time and the broker messages that announce changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline.functions import json as J
from dryline.functions.time import seconds_between, utc_date
from dryline.operators import scope
from dryline.sources.tables import Tables


def json_id(v: str, field: str) -> Column:
    """A whole-number id given as a JSON number or numeric text; NULL otherwise."""
    x = J.json_numeric(v, field)
    return F.when(x.isNotNull() & (x == F.floor(x)) & (F.abs(x) < F.lit(9.0e18)),
                  x.cast("bigint"))


def manual_control_actions(t: Tables) -> DataFrame:
    """Accept or refuse operators' manual device commands issued within runs."""
    req = (t.requests("batch_control").withColumn("_v", J.parse_body())
           .select("request_id", "ts", F.col("app_user_id").alias("caller"),
                   F.col("target_id").alias("batch_id"),
                   J.json_present("_v", "control_id").alias("_has_control"),
                   json_id("_v", "control_id").alias("control_id"),
                   J.json_string("_v", "action_type").alias("action_type")))
    runs = t.batch_run.select("batch_id", F.col("dry_id").alias("run_dry"), "operation_mode",
                              "start_time", "end_time", F.lit(True).alias("_run_known"))
    ctrl = t.control_device.select("control_id", F.col("dry_id").alias("control_dry"),
                                   F.lit(True).alias("_ctrl_known"))
    j = scope.with_access(req.join(runs, "batch_id", "left").join(ctrl, "control_id", "left"),
                          t, "caller", "run_dry")
    running = ((F.col("start_time") <= F.col("ts"))
               & (F.col("end_time").isNull() | (F.col("end_time") > F.col("ts"))))
    reason = (F.when(~F.col("_has_control") | F.col("action_type").isNull()
                     | ~F.col("action_type").isin("activate", "deactivate"),
                     F.lit("VALIDATION_ERROR"))
              .when(F.col("_run_known").isNull() | F.col("_ctrl_known").isNull(),
                    F.lit("NOT_FOUND"))
              .when(~F.col("has_access"), F.lit("FORBIDDEN"))
              .when((F.col("operation_mode") != "manual") | ~F.coalesce(running, F.lit(False))
                    | (F.col("control_dry") != F.col("run_dry")),
                    F.lit("BUSINESS_RULE_VIOLATION")))
    accepted = reason.isNull()
    return j.select("request_id", "ts", "batch_id", "control_id", "action_type",
                    accepted.alias("accepted"), reason.alias("reason"),
                    F.when(accepted, F.when(F.col("action_type") == "activate", F.lit("active"))
                           .otherwise(F.lit("inactive"))).alias("status"))


def direct_executes(t: Tables) -> DataFrame:
    """Allowed direct execute requests: (request_id, control_id, ts, set_to), where
    ``set_to`` NULL means toggle."""
    req = (t.requests("control_execute").withColumn("_v", J.parse_body())
           .select("request_id", "ts", F.col("app_user_id").alias("caller"),
                   F.col("target_id").alias("control_id"),
                   (J.json_kind("_v", "value") != "missing").alias("_has_value"),
                   J.json_truthy("_v", "value").alias("_truthy")))
    ctrl = t.control_device.select("control_id", F.col("dry_id").alias("control_dry"))
    allowed = scope.with_access(req.join(ctrl, "control_id"), t, "caller", "control_dry")
    set_to = F.when(F.col("_has_value"),
                    F.when(F.coalesce("_truthy", F.lit(False)), F.lit("active"))
                    .otherwise(F.lit("inactive")))
    return (allowed.where(F.col("has_access"))
            .select("request_id", "control_id", "ts", F.lit("execute").alias("source"),
                    set_to.alias("set_to")))


def _flip(status: Column) -> Column:
    return F.when(status == "active", F.lit("inactive")).otherwise(F.lit("active"))


def _flip_if(status: Column, odd: Column) -> Column:
    return F.when(odd, _flip(status)).otherwise(status)


def _with_day_carry(events: DataFrame) -> DataFrame:
    """Add ``_day`` and ``_state_in``: each device's status when its UTC day of
    events begins, from a small per-(device, day) table, so no window spans a
    device's whole history."""
    is_set = F.col("set_to").isNotNull()
    order = F.struct("ts", "request_id")
    ev = events.withColumn("_day", utc_date("ts"))
    per_day = (ev.groupBy("control_id", "_day")
               .agg(F.max_by("set_to", F.when(is_set, order)).alias("_last_set"),
                    F.max(F.when(is_set, order)).alias("_last_set_at"),
                    F.sum(F.when(is_set, 0).otherwise(1)).alias("_toggles"),
                    F.collect_list(F.when(~is_set, order)).alias("_toggle_at")))
    per_day = (per_day
               .withColumn("_after", F.when(F.col("_last_set_at").isNull(), F.col("_toggles"))
                           .otherwise(F.size(F.filter("_toggle_at", lambda o: o > F.col(
                               "_last_set_at")))))
               .drop("_toggle_at"))
    days = Window.partitionBy("control_id").orderBy("_day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    with_sum = per_day.withColumn("_cum", F.coalesce(F.sum("_toggles").over(before), F.lit(0)))
    last = F.last(F.when(F.col("_last_set").isNotNull(),
                         F.struct(F.col("_cum").alias("cum"), F.col("_toggles").alias("t"),
                                  F.col("_after").alias("k"), F.col("_last_set").alias("v"))),
                  ignorenulls=True).over(before)
    carry = with_sum.withColumn("_ls", last)
    # toggles since the last absolute setting before the day, and that setting
    since = F.when(F.col("_ls").isNull(), F.col("_cum")).otherwise(
        F.col("_ls.k") + F.col("_cum") - F.col("_ls.cum") - F.col("_ls.t"))
    base = F.coalesce(F.col("_ls.v"), F.lit("inactive"))
    state_in = _flip_if(base, since % 2 == 1)
    carry = carry.select("control_id", "_day", state_in.alias("_state_in"))
    return ev.join(carry, ["control_id", "_day"])


def operator_commands(t: Tables, manual: DataFrame | None = None) -> DataFrame:
    """Accepted manual commands and direct executes as (request_id, control_id, ts, source,
    set_to); ``set_to`` NULL means toggle."""
    m = manual if manual is not None else manual_control_actions(t)
    return (m.where(F.col("accepted"))
            .select("request_id", "control_id", "ts", F.lit("manual").alias("source"),
                    F.col("status").alias("set_to"))
            .unionByName(direct_executes(t)))


def control_state_history(t: Tables, manual: DataFrame | None = None) -> DataFrame:
    """Status of each device after every event, last write winning."""
    return replay_commands(operator_commands(t, manual))


def replay_commands(commands: DataFrame) -> DataFrame:
    """Status of each device after every command in (ts, request_id) order.

    A toggle flips the status; the status after an event is the last
    absolute setting before it flipped once per toggle since. Each device's
    day of events starts from the status carried in from earlier days, and
    two windows per (device, day) finish the day.
    """
    events = _with_day_carry(commands)
    order = Window.partitionBy("control_id", "_day").orderBy("ts", "request_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    is_set = F.col("set_to").isNotNull()
    with_group = (events.withColumn("_grp", F.sum(F.when(is_set, 1).otherwise(0)).over(upto))
                  .withColumn("_base", F.coalesce(F.last("set_to", ignorenulls=True).over(upto),
                                                  F.col("_state_in"))))
    in_group = (Window.partitionBy("control_id", "_day", "_grp").orderBy("ts", "request_id")
                .rowsBetween(Window.unboundedPreceding, 0))
    flips = F.sum(F.when(is_set, 0).otherwise(1)).over(in_group)
    status = _flip_if(F.col("_base"), flips % 2 == 1)
    return with_group.select("request_id", "control_id", "ts", "source", status.alias("status"))


def control_final_state(t: Tables, history: DataFrame) -> DataFrame:
    """Each device's stored status beside its replayed final status."""
    last = (history.groupBy("control_id")
            .agg(F.max_by("status", F.struct("ts", "request_id")).alias("replayed_status"),
                 F.count(F.lit(1)).alias("events")))
    return (t.control_device.select("control_id", "dry_id", F.col("status").alias("stored_status"))
            .join(last, "control_id", "left")
            .select("control_id", "dry_id", "stored_status", "replayed_status",
                    F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
                    F.when(F.col("replayed_status").isNotNull(),
                           F.col("stored_status") == F.col("replayed_status")).alias("matches")))


def device_on_off_durations(history: DataFrame, as_of: Column) -> DataFrame:
    """Seconds each device spent active and inactive after its first event, and
    its switches. Each (device, day) is scanned on its own; the next day's first
    event and the previous day's last status come from a small per-day table."""
    ev = history.withColumn("_day", utc_date("ts"))
    order = F.struct("ts", "request_id")
    per_day = (ev.groupBy("control_id", "_day")
               .agg(F.min("ts").alias("_first_ts"),
                    F.max_by("status", order).alias("_last_status")))
    days = Window.partitionBy("control_id").orderBy("_day")
    per_day = per_day.select("control_id", "_day",
                             F.lead("_first_ts").over(days).alias("_next_day_ts"),
                             F.lag("_last_status").over(days).alias("_prev_day_status"))
    inside = Window.partitionBy("control_id", "_day").orderBy("ts", "request_id")
    ev = ev.join(per_day, ["control_id", "_day"])
    nxt = F.coalesce(F.lead("ts").over(inside), F.col("_next_day_ts"), as_of)
    held = F.greatest(F.lit(0.0), seconds_between(F.col("ts"), nxt))
    prev = F.coalesce(F.lag("status").over(inside), F.col("_prev_day_status"), F.lit("inactive"))
    spans = ev.select("control_id", "status", held.alias("_held"),
                      (F.col("status") != prev).alias("_switch"))
    return (spans.groupBy("control_id")
            .agg(F.sum(F.when(F.col("status") == "active", F.col("_held")).otherwise(0.0))
                 .alias("active_seconds"),
                 F.sum(F.when(F.col("status") == "inactive", F.col("_held")).otherwise(0.0))
                 .alias("inactive_seconds"),
                 F.sum(F.when(F.col("_switch"), 1).otherwise(0)).cast("bigint").alias("switches")))


def control_outbox_messages(t: Tables, history: DataFrame) -> DataFrame:
    """Broker messages announcing each device's status after each event.

    The device feed is the feed_map row for the device's dryer and type with
    the smallest (broker, feed); events without one publish nothing.
    """
    feeds = (t.feed_map.where(F.col("dry_id").isNotNull() & F.col("control_type").isNotNull())
             .groupBy("dry_id", "control_type")
             .agg(F.min(F.struct("broker", "feed", "username")).alias("_f")))
    ctrl = t.control_device.select("control_id", "dry_id", "control_type")
    payload = F.to_json(F.struct(F.col("control_id"), F.col("status"),
                                 F.col("dry_id").alias("dryer_id")))
    return (history.join(ctrl, "control_id").join(feeds, ["dry_id", "control_type"])
            .select("request_id", "control_id", F.col("_f.broker").alias("broker"),
                    F.concat(F.col("_f.username"), F.lit("/feeds/"), F.col("_f.feed"))
                    .alias("topic"), payload.alias("payload")))
