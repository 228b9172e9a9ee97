"""Recipe phase timelines and the clock-driven phase logic of runs.

A recipe's phases, ordered by (phase_order, phase_id), are laid end to end:
``start_s`` is the running sum of the earlier durations. Per-run questions
("which phase is it in?", "which phases has it entered?") join runs to the
per-recipe timeline, a dimension whose size is the catalogue's, and resolve
the phase with array functions instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline.functions.time import add_seconds, floor_seconds_between
from dryline.sources.tables import Tables


def _laid_out(t: Tables, *extra: str) -> DataFrame:
    order = Window.partitionBy("recipe_id").orderBy("phase_order", "phase_id")
    whole = Window.partitionBy("recipe_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    dur = F.col("duration_seconds").cast("bigint")
    return (t.phase.select("recipe_id", "phase_id", "phase_order", "duration_seconds", *extra)
            .withColumn("start_s", F.coalesce(F.sum(dur).over(before), F.lit(0).cast("bigint")))
            .withColumn("end_s", F.col("start_s") + dur)
            .withColumn("total_s", F.coalesce(F.sum(dur).over(whole), F.lit(0).cast("bigint")))
            .withColumn("_rn", F.row_number().over(order))
            .withColumn("is_first", F.col("_rn") == 1)
            .withColumn("is_last", F.col("_rn") == F.count(F.lit(1)).over(whole))
            .drop("_rn"))


def phase_timeline(t: Tables) -> DataFrame:
    """One row per phase with its start and end offsets, the recipe total and
    first/last flags."""
    return _laid_out(t)


def recipe_timelines(t: Tables) -> DataFrame:
    """Per recipe with phases: ``timeline`` (array of phase structs in order) and ``total_s``.

    Built without a join, so that Spark can tell how small it is and readings
    meet it without being shuffled by recipe.
    """
    tl = _laid_out(t, "humidity", "temperature", "light")
    item = F.struct("phase_order", "phase_id", "duration_seconds", "start_s", "end_s",
                    "humidity", "temperature", "light")
    return (tl.groupBy("recipe_id")
            .agg(F.array_sort(F.collect_list(item)).alias("timeline"),
                 F.max("total_s").alias("total_s")))


def current_phase(timeline: Column, elapsed: Column) -> Column:
    """Rule and progress clock: the first phase with ``elapsed <= end_s``, the
    last once past the end; NULL without phases (an exact boundary picks the
    earlier phase)."""
    hit = F.filter(timeline, lambda p: elapsed <= p["end_s"])
    return F.when(F.size(timeline) > 0,
                  F.coalesce(F.try_element_at(hit, F.lit(1)), F.element_at(timeline, -1)))


def scheduled_phase(timeline: Column, elapsed: Column) -> Column:
    """Scheduler clock: the last phase with ``start_s <= elapsed`` (an exact
    boundary picks the later phase)."""
    hit = F.filter(timeline, lambda p: p["start_s"] <= elapsed)
    return F.try_element_at(hit, F.lit(-1))


def running_elapsed(as_of: Column, only_running: bool = True) -> Column:
    """Stored elapsed seconds plus, for a running run with a start time, the
    whole seconds from its start to ``as_of`` (never negative)."""
    since = F.greatest(F.lit(0).cast("bigint"), floor_seconds_between("start_time", as_of))
    add = F.when(F.col("start_time").isNotNull(), since).otherwise(F.lit(0).cast("bigint"))
    if only_running:
        add = F.when(F.col("status") == "running", add).otherwise(F.lit(0).cast("bigint"))
    return F.col("elapsed_seconds").cast("bigint") + add


def batch_progress(t: Tables, as_of: Column) -> DataFrame:
    """Every run's elapsed time, current phase and remaining time at ``as_of``."""
    active = F.col("status").isin("running", "paused")
    runs = (t.batch_run.select("batch_id", "status", "elapsed_seconds", "start_time", "recipe_id")
            .join(recipe_timelines(t), "recipe_id", "left")
            .withColumn("timeline", F.coalesce("timeline", F.array()))
            .withColumn("elapsed", F.when(active, running_elapsed(as_of))
                        .otherwise(F.lit(0).cast("bigint")))
            .withColumn("cur", F.when(active, current_phase(F.col("timeline"), F.col("elapsed")))))
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("total_s"), zero)
    return runs.select(
        "batch_id", "status", F.col("elapsed").alias("elapsed_seconds"),
        F.col("cur.phase_id").alias("phase_id"), F.col("cur.phase_order").alias("phase_order"),
        total.alias("total_duration_seconds"),
        F.when(F.col("cur").isNotNull(),
               F.greatest(zero, F.col("cur.end_s") - F.col("elapsed"))).otherwise(zero)
        .alias("phase_remaining_seconds"),
        F.when(active, F.greatest(zero, total - F.col("elapsed"))).otherwise(zero)
        .alias("total_remaining_seconds"))


def advance_scheduled_batches(t: Tables, as_of: Column) -> DataFrame:
    """Scheduler tick for running scheduled runs: fail without phases, complete
    once the elapsed time reaches the recipe total, else report the phase."""
    runs = (t.batch_run.where((F.col("status") == "running")
                              & (F.col("operation_mode") == "scheduled"))
            .join(recipe_timelines(t), "recipe_id", "left")
            .withColumn("elapsed", running_elapsed(as_of, only_running=False)))
    outcome = (F.when(F.col("timeline").isNull(), F.lit("failed"))
               .when(F.col("elapsed") >= F.col("total_s"), F.lit("completed"))
               .otherwise(F.lit("running")))
    return runs.select(
        "batch_id", "dry_id", F.col("elapsed").alias("elapsed_seconds"), outcome.alias("outcome"),
        F.when(outcome == "running",
               scheduled_phase(F.col("timeline"), F.col("elapsed"))["phase_order"])
        .alias("phase_order"),
        F.when(outcome == "running", F.lit("Running")).otherwise(F.lit("Idle"))
        .alias("dryer_status"))


def start_due_batches(t: Tables, as_of: Column) -> DataFrame:
    """Scheduler tick for due pending scheduled runs: on an Idle dryer the
    earliest due run starts; every other due run is skipped and stays pending."""
    due = (t.batch_run.where((F.col("status") == "pending")
                             & (F.col("operation_mode") == "scheduled")
                             & F.col("scheduled_start_time").isNotNull()
                             & (F.col("scheduled_start_time") <= as_of))
           .select("batch_id", "dry_id", "recipe_id", "scheduled_start_time"))
    first = Window.partitionBy("dry_id").orderBy("scheduled_start_time", "batch_id")
    firsts = (phase_timeline(t).where(F.col("is_first"))
              .select("recipe_id", F.col("phase_id").alias("first_phase_id")))
    ranked = (due.join(t.dryer.select("dry_id", F.col("status").alias("dryer_status")),
                       "dry_id", "left")
              .withColumn("_rank", F.row_number().over(first)))
    started = (F.col("dryer_status") == "Idle") & (F.col("_rank") == 1)
    return (ranked.join(firsts, "recipe_id", "left")
            .select("batch_id", "dry_id", "scheduled_start_time",
                    F.when(started, F.lit("started")).otherwise(F.lit("skipped")).alias("outcome"),
                    F.when(started, F.col("first_phase_id")).alias("first_phase_id")))


def _entered_phase_actions(t: Tables, as_of: Column) -> DataFrame:
    runs = (t.batch_run.where((F.col("operation_mode") == "scheduled")
                              & F.col("start_time").isNotNull())
            .select("batch_id", "dry_id", "recipe_id", "start_time", "end_time",
                    F.col("elapsed_seconds").cast("bigint").alias("stored_elapsed")))
    run_length = F.col("stored_elapsed") + floor_seconds_between(
        "start_time", F.coalesce(F.col("end_time"), as_of))
    entered = (runs.join(phase_timeline(t), "recipe_id")
               .where(F.col("is_first") | ((F.col("start_s") <= run_length)
                                           & (F.col("start_s") < F.col("total_s")))))
    acts = t.phase_action.select("phase_id", "action_id", "control_id", "action_type",
                                 "start_offset_seconds",
                                 F.col("duration_seconds").alias("action_duration"))
    owner = t.control_device.select("control_id", F.col("dry_id").alias("control_dry_id"))
    entered_at = F.when(F.col("start_s") >= F.col("stored_elapsed"),
                        add_seconds("start_time", F.col("start_s") - F.col("stored_elapsed")))
    return (entered.join(acts, "phase_id").join(owner, "control_id", "left")
            .withColumn("applied", F.coalesce(F.col("control_dry_id") == F.col("dry_id"),
                                              F.lit(False)))
            .withColumn("entered_at", entered_at))


def phase_entry_actions(t: Tables, as_of: Column) -> DataFrame:
    """Device actions each scheduled run issues as it enters its phases."""
    return _entered_phase_actions(t, as_of).select(
        "batch_id", "action_id", "phase_id", "phase_order", "control_id", "action_type",
        "applied", "entered_at")


def timed_phase_actions(t: Tables, as_of: Column) -> DataFrame:
    """Applied phase actions scheduled at their offsets after phase entry."""
    acts = _entered_phase_actions(t, as_of).where(F.col("applied")
                                                  & F.col("entered_at").isNotNull())
    due = add_seconds("entered_at", F.coalesce(F.col("start_offset_seconds"), F.lit(0)))
    return acts.select("batch_id", "action_id", "control_id", "action_type",
                       due.alias("due_at"),
                       F.when(F.col("action_duration").isNotNull(),
                              add_seconds(due, F.col("action_duration"))).alias("until_at"))
