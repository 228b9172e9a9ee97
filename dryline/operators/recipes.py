"""Replacing the phases of existing recipes, wholly or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dryline.operators import scope
from dryline.operators.ordered import global_position
from dryline.schemas import ACTION_TYPES, TABLES
from dryline.sources.tables import Tables


def replace_recipe_phases(t: Tables) -> DataFrame:
    """Every request to replace a recipe's phases with its outcome and the first failing check.

    Requests apply in (ts, request_id) order. New phases get new ids, which no policy names, and a
    recipe with a policy on a phase is never changed, so the policy check needs only the stored
    tables. A missing list of actions counts as an empty one.
    """
    requests = (t.floor_request.where(F.col("action") == "recipe_phases").dropDuplicates(["request_id"])
                .select("request_id", "ts", "app_user_id", F.col("target_id").alias("recipe_id"), "phases",
                        F.flatten(F.transform("phases", lambda p: F.coalesce(p["actions"], F.array())))
                        .alias("_actions")))
    unknown_controls = (requests.select("request_id", F.explode("_actions.control_id").alias("control_id"))
                        .join(t.control_device, "control_id", "left_anti")
                        .select("request_id", F.lit(True).alias("_unknown_control")).distinct())
    governed = (t.phase.join(t.policy_rule, "phase_id", "left_semi")
                .select("recipe_id", F.lit(True).alias("_governed")).distinct())
    stored = t.recipe_doc.select("recipe_id", F.coalesce(F.size("phases"), F.lit(0)).alias("_stored"))
    admins = scope.active_admins(t).select("app_user_id", F.lit(True).alias("_admin"))
    checked = (requests.join(admins, "app_user_id", "left").join(stored, "recipe_id", "left")
               .join(governed, "recipe_id", "left").join(unknown_controls, "request_id", "left"))
    bad_phase = F.exists("phases", lambda p: p["phase_order"].isNull() | p["duration_seconds"].isNull()
                         | (p["duration_seconds"] < 0))
    bad_action = F.exists("_actions", lambda a: a["control_id"].isNull()
                          | ~F.coalesce(a["action_type"].isin(ACTION_TYPES), F.lit(False)))
    reason = (F.when(F.col("_admin").isNull(), F.lit("FORBIDDEN"))
              .when(F.col("phases").isNull() | (F.size("phases") == 0), F.lit("VALIDATION_ERROR"))
              .when(F.col("_stored").isNull(), F.lit("NOT_FOUND"))
              .when(F.col("_governed"), F.lit("CONFLICT"))
              .when(bad_phase | bad_action, F.lit("VALIDATION_ERROR"))
              .when(F.size(F.array_distinct("phases.phase_order")) < F.size("phases"), F.lit("CONFLICT"))
              .when(F.col("_unknown_control"), F.lit("NOT_FOUND")))
    earlier = Window.partitionBy("recipe_id").orderBy("ts", "request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    size = F.when(F.col("accepted"), F.size("phases"))
    return (checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
            .withColumn("_before", F.coalesce(F.last(size, ignorenulls=True).over(earlier), "_stored"))
            .select("request_id", "recipe_id", "accepted", "reason",
                    F.when(F.col("accepted"), F.col("_before")).otherwise(0).alias("removed_phases"),
                    F.coalesce(size, F.lit(0)).alias("new_phases"), "ts", "phases"))


def with_new_phases(t: Tables, outcomes: DataFrame) -> DataFrame:
    """The recipe table after the accepted ``outcomes``, new phases and actions under new ids."""
    last = (outcomes.where("accepted").groupBy("recipe_id")
            .agg(F.max_by("phases", F.struct("ts", "request_id")).alias("phases")))
    top = t.phase.agg(F.coalesce(F.max("phase_id"), F.lit(0)).alias("_top"))
    top_action = t.phase_action.agg(F.coalesce(F.max("action_id"), F.lit(0)).alias("_top"))
    phase = (global_position(last.select("recipe_id", F.posexplode("phases").alias("_i", "p")),
                             ["recipe_id", "_i"], "_n")
             .crossJoin(top).withColumn("phase_id", F.col("_top") + F.col("_n")).drop("_top", "_n"))
    action = (global_position(phase.select("phase_id", F.posexplode("p.actions").alias("_j", "a")),
                              ["phase_id", "_j"], "_n").crossJoin(top_action))
    actions = action.groupBy("phase_id").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("_top") + F.col("_n")).alias("action_id"), "a.control_id", "a.action_type",
        F.coalesce("a.start_offset_seconds", F.lit(0)).alias("start_offset_seconds"),
        "a.duration_seconds"))).alias("actions"))
    phases = phase.join(actions, "phase_id", "left").groupBy("recipe_id").agg(F.array_sort(F.collect_list(
        F.struct("phase_id", "p.phase_order", "p.duration_seconds", "p.humidity", "p.temperature", "p.light",
                 F.coalesce("actions", F.array()).alias("actions")))).alias("_new"))
    kind = TABLES["recipe_doc"]["phases"].dataType
    return (t.recipe_doc.join(phases, "recipe_id", "left")
            .withColumn("phases", F.coalesce(F.col("_new").cast(kind), "phases")).drop("_new"))
