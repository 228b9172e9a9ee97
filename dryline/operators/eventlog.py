"""Event log: every event kind shaped into log rows with the plant's message
texts, numbered in event order.

Readings, rule triggers, device actions, lifecycle events and audit events
come from the jobs that decide them; this module only shapes them. Ids follow
(created_at, origin, policy, action) order and are assigned with a
position counted by time buckets, never one global window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.operators import changes, controls, lifecycle, rules
from dryline.operators import telemetry as tm
from dryline.operators.ordered import position_in_time
from dryline.session import cut_lineage, written
from dryline.sources.tables import Tables

LOG_COLUMNS = ["log_style", "message", "created_at", "batch_id", "sensor_id", "control_id",
               "app_user_id", "value"]
_ORDER = ["created_at", "_src", "_o1", "_o2", "_o3"]
# Event families, in the order rows of one instant are numbered.
READINGS, CONTROLS, LIFECYCLE, AUDIT = 0, 1, 2, 3


def js_number_text(c: Column) -> Column:
    """A double as a JavaScript template prints it, at any size: ``120`` not ``120.0``,
    plain digits from 0.000001 up to 21 digits, else a form such as ``1e+25`` or ``1.5e-7``."""
    size = F.abs(c).cast("string")
    parts = F.split(size, "E")
    power = F.coalesce(F.try_element_at(parts, F.lit(2)).cast("int"), F.lit(0))
    digits = F.regexp_replace(F.regexp_replace(parts[0], r"\.", ""), "0+$", "")
    count = F.length(digits)
    rest = F.substring(digits, 2, 1 << 10)
    scientific = F.concat(
        F.left(digits, F.lit(1)), F.when(count > 1, F.concat(F.lit("."), rest)).otherwise(F.lit("")),
        F.when(power > 0, F.lit("e+")).otherwise(F.lit("e-")), F.abs(power).cast("string"))
    text = (F.when(c == 0, F.lit("0"))
            .when(F.size(parts) < 2, F.regexp_replace(size, r"\.0$", ""))
            .when((power >= 21) | (power < -6), scientific)
            .when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
            .when(count <= power + 1, F.rpad(digits, power + 1, F.lit("0")))
            .otherwise(F.concat(F.left(digits, power + 1), F.lit("."),
                                digits.substr(power + 2, count))))
    return F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), text)


def _rows(df: DataFrame, style, message, created="created_at", batch=None, sensor=None,
          control=None, user=None, value=None, o1=None, o2=None, o3=None,
          src: int = READINGS) -> DataFrame:
    def col(x, typ):
        if x is None:
            return F.lit(None).cast(typ)
        return F.col(x).cast(typ) if isinstance(x, str) else x.cast(typ)
    return df.select(
        (F.lit(style) if isinstance(style, str) else style).alias("log_style"),
        message.alias("message"), F.col(created).alias("created_at"),
        col(batch, "bigint").alias("batch_id"), col(sensor, "bigint").alias("sensor_id"),
        col(control, "bigint").alias("control_id"), col(user, "bigint").alias("app_user_id"),
        col(value, "double").alias("value"),
        F.lit(src).alias("_src"), col(o1, "bigint").alias("_o1"),
        col(o2, "bigint").alias("_o2"), col(o3, "bigint").alias("_o3"))


def reading_events(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(accepted readings of the merged broker and API stream, their log rows).

    Readings of both sources pass one deadband in stream order; the stream
    position serves as the tie-breaking sequence number."""
    merged = tm.merged_reading_stream(t)
    accepted = tm.deadband_filter(t, merged.withColumnRenamed("stream_position", "seq"), keep=("source",),
                                  accepted_only=True)
    return accepted.select("seq", "sensor_id", "ts", "value"), reading_rows(accepted)


def reading_rows(accepted: DataFrame) -> DataFrame:
    """parameter_change rows of accepted readings (seq, sensor_id, ts, value, source)."""
    msg = F.concat(F.lit("["), F.col("source"), F.lit("] sensor "),
                   F.col("sensor_id").cast("string"), F.lit(" -> "), js_number_text(F.col("value")))
    return _rows(accepted, "parameter_change", msg, created="ts", sensor="sensor_id",
                 value="value", o1="seq", o2=F.lit(0), o3=F.lit(0))


def rule_events(t: Tables, accepted: DataFrame,
                values: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(policy switches, log rows of triggers and switches) for accepted readings;
    ``values`` (default: the accepted readings) feed the conditions' latest values."""
    attached = tm.attach_running_batch(t, accepted)
    # Triggers and switches both come from the evaluations.
    ev = written(rules.evaluate_policies(t, attached, accepted if values is None else values))
    pol = t.policy_rule.select("policy_id", "policy_name", "policy_type")
    ev = ev.join(pol, "policy_id")
    fired = F.concat(F.lit("Policy "), F.col("policy_name"), F.lit(" triggered ("),
                     F.col("policy_type"), F.lit(") on phase "), F.col("phase_order").cast("string"))
    skipped = F.concat(F.lit("Policy "), F.col("policy_name"),
                       F.lit(" skipped: no conditions defined"))
    is_fired = F.col("outcome") == "fired"
    triggers = _rows(ev, "sensor_trigger", F.when(is_fired, fired).otherwise(skipped),
                     created="ts", batch="batch_id", sensor="sensor_id",
                     value=F.when(is_fired, F.col("value")), o1="seq", o2="policy_id",
                     o3=F.lit(0))
    switches = rules.policy_device_actions(t, ev)
    sw = (switches.join(pol, "policy_id")
          .join(t.control_device.select("control_id", "control_type"), "control_id"))
    msg = F.concat(F.lit("Policy "), F.col("policy_name"), F.lit(": "), F.col("control_type"),
                   F.lit(" #"), F.col("control_id").cast("string"), F.lit(" -> "),
                   F.col("status"))
    actions = _rows(sw, "device_action", msg, created="ts", batch="batch_id", control="control_id",
                    o1="seq", o2="policy_id", o3="action_id")
    return switches, triggers.unionByName(actions)


def control_events(t: Tables) -> DataFrame:
    """Log rows of accepted manual commands and allowed direct executes."""
    manual = controls.manual_control_actions(t)
    callers = t.requests("batch_control", "control_execute").select("request_id", "app_user_id")
    acc = manual.where(F.col("accepted")).join(callers, "request_id")
    m = _rows(acc, "device_action",
              F.concat(F.lit("Manual action "), F.col("action_type"), F.lit(" on control "),
                       F.col("control_id").cast("string")),
              created="ts", batch="batch_id", control="control_id", user="app_user_id",
              o1="request_id", o2=F.lit(0), o3=F.lit(0), src=CONTROLS)
    history = controls.control_state_history(t, manual)
    ex = history.where(F.col("source") == "execute").join(callers, "request_id")
    e = _rows(ex, "device_action",
              F.concat(F.lit("Control "), F.col("control_id").cast("string"),
                       F.lit(" executed: "), F.col("status")),
              created="ts", control="control_id", user="app_user_id", o1="request_id",
              o2=F.lit(0), o3=F.lit(0), src=CONTROLS)
    return m.unionByName(e)


def lifecycle_events(t: Tables, events: DataFrame) -> DataFrame:
    """Log rows of accepted lifecycle commands and scheduler actions, with the
    phase actions of each phase entered by a scheduled run."""
    ev = (lifecycle.with_times(events.where(F.col("accepted")
                                            & ~F.col("kind").isin("segment", "final",
                                                                  "threshold", "dryer_patch")))
          .join(t.with_floor_requests().requests().select("request_id", "app_user_id"), "request_id", "left"))
    b = F.col("batch_id").cast("string")
    kind = F.col("kind")
    style = (F.when(kind.isin("start", "auto_start"), F.lit("batch_start"))
             .when(kind == "pause", F.lit("batch_pause"))
             .when(kind == "resume", F.lit("batch_resume"))
             .when(kind == "abort", F.lit("batch_abort"))
             .when(kind.isin("stop", "auto_complete", "auto_fail"), F.lit("batch_end"))
             .when(kind.isin("auto_skip", "phase_entry"), F.lit("batch_running")))
    ev = ev.join(t.phase.select("phase_id", "duration_seconds"), "phase_id", "left")
    message = (F.when(kind == "start", F.concat(F.lit("Batch "), b, F.lit(" started")))
               .when(kind == "auto_start",
                     F.concat(F.lit("Batch "), b, F.lit(" auto-started (scheduled)")))
               .when(kind == "pause", F.concat(F.lit("Batch "), b, F.lit(" paused")))
               .when(kind == "resume", F.concat(F.lit("Batch "), b, F.lit(" resumed")))
               .when(kind == "abort", F.concat(F.lit("Batch "), b, F.lit(" aborted")))
               .when(kind == "stop", F.concat(F.lit("Batch "), b, F.lit(" stopped with status "),
                                              F.col("batch_status")))
               .when(kind == "auto_complete",
                     F.concat(F.lit("Scheduled batch "), b, F.lit(" completed")))
               .when(kind == "auto_fail", F.concat(F.lit("Scheduled batch "), b,
                                                   F.lit(" failed due to missing recipe phases")))
               .when(kind == "auto_skip",
                     F.concat(F.lit("Scheduled batch "), b, F.lit(" skipped because dryer "),
                              F.col("dry_id").cast("string"), F.lit(" is not Idle")))
               .when(kind == "phase_entry",
                     F.concat(F.lit("Batch "), b, F.lit(" entered phase "),
                              F.col("phase_order").cast("string"), F.lit(" ("),
                              F.col("duration_seconds").cast("string"), F.lit("s)"))))
    user = F.when(kind.isin("start", "pause", "resume", "abort", "stop"), F.col("app_user_id"))
    o1 = F.coalesce(F.col("request_id"), F.col("batch_id"))
    step = F.coalesce(F.col("phase_order"), F.lit(0)) * 2
    rows = _rows(ev.where(style.isNotNull()), style, message, created="ts", batch="batch_id",
                 user=user, o1=o1, o2=step, o3=F.lit(0), src=LIFECYCLE)
    acts = (ev.where(kind == "phase_entry")
            .join(t.phase_action.select("phase_id", "action_id", "control_id", "action_type",
                                        "start_offset_seconds"), "phase_id")
            .join(t.control_device.select("control_id", "control_type", "control_name"),
                  "control_id", "left"))
    label = F.coalesce(F.when(F.length("control_name") > 0, F.col("control_name")),
                       F.col("control_id").cast("string"))
    msg = F.concat(F.lit("Phase action: "), F.col("action_type"), F.lit(" "),
                   F.coalesce(F.col("control_type"), F.lit("")), F.lit(" "), label,
                   F.lit(" in batch "), b)
    phase_rows = _rows(acts, "device_action", msg, created="ts", batch="batch_id",
                       control="control_id", o1=o1, o2=step + 1, o3="action_id", src=LIFECYCLE)
    return rows.unionByName(phase_rows)


def audit_events(t: Tables) -> DataFrame:
    """Audit rows of accepted threshold condition and threshold action requests."""
    req = t.requests("threshold_condition", "threshold_actions").withColumn(
        "_v", F.expr("try_parse_json(body)"))
    conds = (changes.upsert_threshold_conditions(t).where(F.col("accepted"))
             .join(req, "request_id"))
    from dryline.functions import json as J
    value = J.json_numeric("_v", "threshold_value")
    sensor = J.json_numeric("_v", "sensor_id").cast("bigint")
    cmsg = F.concat(F.lit("Batch "), F.col("batch_id").cast("string"),
                    F.lit(": Threshold condition set - Sensor "), sensor.cast("string"), F.lit(" "),
                    J.json_string("_v", "cp_operator"), F.lit(" "), js_number_text(value))
    c = _rows(conds, "audit_config_change", cmsg, created="ts", batch="batch_id", sensor=sensor,
              user="app_user_id", o1="request_id", o2=F.lit(0), o3=F.lit(0), src=AUDIT)
    acts = (changes.replace_threshold_actions(t).where(F.col("accepted")).drop("ts")
            .join(req, "request_id"))
    amsg = F.concat(F.lit("Batch "), F.col("batch_id").cast("string"),
                    F.lit(": Threshold actions configured - "),
                    F.col("action_count").cast("string"), F.lit(" action(s) set"))
    a = _rows(acts, "audit_config_change", amsg, created="ts", batch="batch_id",
              user="app_user_id", o1="request_id", o2=F.lit(0), o3=F.lit(0), src=AUDIT)
    return c.unionByName(a)


def policy_switches(t: Tables) -> DataFrame:
    """The switches that ``rule_events`` finds for ``reading_events``, without any log rows.

    Readings are numbered in the whole stream; past that, only those that can fire a policy go on."""
    readings = (tm.merged_reading_stream(t).withColumnRenamed("stream_position", "seq")
                .join(rules.sensors_of_rules(t), "sensor_id", "left_semi"))
    accepted = tm.deadband_filter(t, readings, accepted_only=True)
    return rules.policy_device_actions(t, rules.evaluate_policies(t, tm.attach_running_batch(t, accepted), accepted))


def switch_outbox(t: Tables, switches: DataFrame) -> DataFrame:
    """Broker messages telling devices the status a policy switched them to."""
    feeds = (t.feed_map.where(F.col("dry_id").isNotNull() & F.col("control_type").isNotNull())
             .groupBy("dry_id", "control_type")
             .agg(F.min(F.struct("broker", "feed", "username")).alias("_f")))
    ctrl = t.control_device.select("control_id", "dry_id", "control_type")
    payload = F.to_json(F.struct(F.col("control_id"), F.col("status"),
                                 F.col("dry_id").alias("dryer_id")))
    return (switches.join(ctrl, "control_id").join(feeds, ["dry_id", "control_type"])
            .select("seq", "policy_id", "action_id", "control_id", "ts",
                    F.col("_f.broker").alias("broker"),
                    F.concat(F.col("_f.username"), F.lit("/feeds/"), F.col("_f.feed"))
                    .alias("topic"), payload.alias("payload")))


def ingest_telemetry(t: Tables) -> dict[str, DataFrame]:
    """The telemetry job: log rows of readings, triggers and switches, the
    latest accepted values and the device outbox."""
    accepted, readings = reading_events(t)
    switches, rule_rows = rule_events(t, accepted)
    return {"log": number_log(readings.unionByName(rule_rows)),
            "latest": tm.latest_values(accepted),
            "outbox": switch_outbox(t, switches)}


def number_log(rows: DataFrame) -> DataFrame:
    """Assign increasing log ids in event order."""
    numbered = position_in_time(rows, _ORDER, "log_id")
    return numbered.select("log_id", *LOG_COLUMNS)


def build_plant_log(t: Tables, period_start_us: int, as_of_us: int) -> DataFrame:
    """The whole event log of the period from the landed messages and requests."""
    accepted, readings = reading_events(t)
    _, rule_rows = rule_events(t, accepted)
    replay = cut_lineage(t.spark, lifecycle.replay_lifecycle(t, period_start_us, as_of_us))
    # The numbering reads its rows twice; those decided from requests are worked out once.
    requested = written(reduce(DataFrame.unionByName,
                               [control_events(t), lifecycle_events(t, replay), audit_events(t)]))
    return number_log(readings.unionByName(rule_rows).unionByName(requested))
