"""Rule evaluation: which policies fire on each accepted reading inside a run,
and the device switches they cause.

Rules only read sensors and switch devices of the run's own dryer, so all of
this is keyed by dryer and reading; there is no feedback from device state
into rule evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.functions.time import floor_seconds_between
from dryline.operators import phases
from dryline.operators.ordered import asof_last
from dryline.session import written
from dryline.sources.tables import Tables


def compare(op: Column, left: Column, right: Column) -> Column:
    """Condition operator chosen by data; unknown operators and missing values fail."""
    return F.coalesce(
        F.when(op == ">", left > right)
        .when(op == "<", left < right)
        .when(op == ">=", left >= right)
        .when(op == "<=", left <= right)
        .when(op == "=", left == right)
        .otherwise(F.lit(False)), F.lit(False))


def sensors_of_rules(t: Tables) -> DataFrame:
    """Sensors of the dryers that have a sensor tested by an active policy.

    A policy fires on a run only if a condition counts on the run's dryer, so the
    readings of all other sensors switch nothing.
    """
    sensors = t.sensor_device.select("sensor_id", "dry_id")
    tested = (t.policy_rule.where(F.col("is_active"))
              .select(F.explode("conditions.sensor_id").alias("sensor_id")))
    dryers = sensors.join(tested, "sensor_id", "left_semi").select("dry_id")
    return sensors.join(dryers, "dry_id", "left_semi").select("sensor_id")


def evaluate_policies(t: Tables, attached: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per (reading, policy) that fires or is skipped.

    ``attached``: accepted readings with their run (attach_running_batch).
    ``accepted``: every accepted reading (seq, sensor_id, ts, value), the
    source of the latest values that conditions test.
    Also returns ``dry_id`` and ``ts`` of the reading for downstream use.
    """
    in_run = (attached.where(F.col("batch_id").isNotNull())
              .join(phases.recipe_timelines(t).select("recipe_id", "timeline"), "recipe_id")
              .withColumn("clock", floor_seconds_between("start_time", "ts"))
              .withColumn("phase", phases.current_phase(F.col("timeline"), F.col("clock")))
              .where(F.col("phase").isNotNull())
              .select("seq", "sensor_id", "value", "ts", "dry_id", "batch_id", "threshold_enabled",
                      F.col("phase.phase_id").alias("phase_id"),
                      F.col("phase.phase_order").alias("phase_order")))
    policies = (t.policy_rule.where(F.col("is_active"))
                .select("policy_id", "policy_type", "phase_id"))
    # Which conditions count depends on the policy and the dryer alone.
    conditions = (t.policy_condition
                  .join(t.sensor_device.select("sensor_id", "dry_id"), "sensor_id")
                  .groupBy("policy_id", "dry_id")
                  .agg(F.collect_list(F.struct(F.col("sensor_id").alias("sensor"), F.col("value").alias("limit"),
                                               F.col("cp_operator").alias("op"))).alias("conditions")))
    # A condition on the reading's own sensor tests the reading; only others need a latest value.
    own_hold = F.forall("conditions", lambda c: (c["sensor"] != F.col("sensor_id"))
                        | compare(c["op"], F.col("value"), c["limit"]))
    others = F.filter("conditions", lambda c: c["sensor"] != F.col("sensor_id"))
    columns = ["seq", "policy_id", "batch_id", "phase_id", "phase_order", "outcome", "sensor_id", "value",
               "dry_id", "ts"]
    candidates = written(
        in_run.join(policies, "phase_id")
        .where(~((F.col("policy_type") == "threshold")
                 & ~F.coalesce(F.col("threshold_enabled"), F.lit(False))))
        .join(conditions, ["policy_id", "dry_id"], "left")
        .where(F.col("conditions").isNull() | own_hold)
        .withColumn("others", others)
        .withColumn("outcome", F.when(F.col("conditions").isNull(), F.lit("skipped"))
                    .when(F.size("others") == 0, F.lit("fired")))
        .select(*columns, "others"))
    reading = F.struct("sensor_id", "value").alias("reading")
    probes = (candidates.where(F.col("outcome").isNull())
              .select("seq", "ts", "policy_id", "batch_id", "phase_id", "phase_order", "dry_id", reading,
                      F.explode("others").alias("c"))
              .select("*", F.col("c.sensor").alias("sensor_id")))
    values = (accepted.select("sensor_id", "ts", "seq", "value")
              .join(t.policy_condition.select("sensor_id").distinct(), "sensor_id", "left_semi"))
    fired = (asof_last(values, probes, "sensor_id", "latest")
             .groupBy("seq", "ts", "policy_id", "batch_id", "phase_id", "phase_order", "dry_id", "reading")
             .agg(F.bool_and(compare(F.col("c.op"), F.col("latest"), F.col("c.limit"))).alias("holds"))
             .where("holds").withColumn("outcome", F.lit("fired")).select("*", "reading.*").select(*columns))
    return candidates.where(F.col("outcome").isNotNull()).select(*columns).unionByName(fired)


def policy_device_actions(t: Tables, evaluations: DataFrame) -> DataFrame:
    """One switch per fired policy action whose device is on the run's dryer."""
    actions = (t.policy_rule.select("policy_id", F.explode("actions").alias("a"))
               .select("policy_id", F.col("a.action_id").alias("action_id"),
                       F.col("a.control_id").alias("control_id"),
                       F.col("a.action_type").alias("action_type")))
    owner = t.control_device.select("control_id", F.col("dry_id").alias("control_dry"))
    return (evaluations.where(F.col("outcome") == "fired")
            .select("seq", "policy_id", "batch_id", "dry_id", "ts")
            .join(actions, "policy_id")
            .join(owner, "control_id")
            .where(F.col("control_dry") == F.col("dry_id"))
            .select("seq", "policy_id", "action_id", "batch_id", "control_id",
                    F.when(F.col("action_type") == "activate", F.lit("active"))
                    .otherwise(F.lit("inactive")).alias("status"), "ts"))


def policy_hit_counts(t: Tables, evaluations: DataFrame) -> DataFrame:
    """Per policy: fired and skipped evaluations, distinct runs, first and last reading."""
    per = (evaluations.groupBy("policy_id")
           .agg(F.sum(F.when(F.col("outcome") == "fired", 1).otherwise(0)).cast("bigint")
                .alias("fired"),
                F.sum(F.when(F.col("outcome") == "skipped", 1).otherwise(0)).cast("bigint")
                .alias("skipped"),
                F.countDistinct("batch_id").alias("runs"),
                F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))
    zero = F.lit(0).cast("bigint")
    return (t.policy_rule.select("policy_id", "policy_type", "phase_id")
            .join(per, "policy_id", "left")
            .select("policy_id", "policy_type", "phase_id",
                    F.coalesce("fired", zero).alias("fired"),
                    F.coalesce("skipped", zero).alias("skipped"),
                    F.coalesce("runs", zero).alias("runs"), "first_seq", "last_seq"))
