"""Typed scan of the plant tables and the relational views derived from them.

``load_tables(spark, location)`` returns a bundle whose attributes are lazy
DataFrames: the stored tables read with their declared schema, and flat views
of the nested documents (phases, phase actions, policy conditions and actions,
user grants, fruits). Nothing is read until a query runs, and column pruning
and filter pushdown reach the Parquet scan through these definitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.schemas import TABLES


class Tables:
    """Lazy bundle of the plant's tables under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.newer: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.location}/{name}.parquet")

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same bundle with newer versions of some stored tables."""
        out = Tables(self.spark, self.location)
        out.newer = {**self.newer, **tables}
        vars(out).update(out.newer)
        return out

    # stored tables
    @cached_property
    def area(self) -> DataFrame:
        return self.read("area")

    @cached_property
    def dryer(self) -> DataFrame:
        return self.read("dryer")

    @cached_property
    def sensor_device(self) -> DataFrame:
        return self.read("sensor_device")

    @cached_property
    def control_device(self) -> DataFrame:
        return self.read("control_device")

    @cached_property
    def feed_map(self) -> DataFrame:
        return self.read("feed_map")

    @cached_property
    def recipe_doc(self) -> DataFrame:
        return self.read("recipe_doc")

    @cached_property
    def policy_rule(self) -> DataFrame:
        return self.read("policy_rule")

    @cached_property
    def app_user(self) -> DataFrame:
        return self.read("app_user")

    @cached_property
    def batch_run(self) -> DataFrame:
        return self.read("batch_run")

    @cached_property
    def api_request(self) -> DataFrame:
        return self.read("api_request")

    @cached_property
    def mqtt_message(self) -> DataFrame:
        return self.read("mqtt_message")

    @cached_property
    def plant_log(self) -> DataFrame:
        return self.read("plant_log")

    @cached_property
    def run_opening(self) -> DataFrame:
        return self.read("run_opening")

    @cached_property
    def dryer_opening(self) -> DataFrame:
        return self.read("dryer_opening")

    @cached_property
    def run_ticket(self) -> DataFrame:
        return self.read("run_ticket")

    @cached_property
    def floor_request(self) -> DataFrame:
        return self.read("floor_request")

    def with_floor_requests(self) -> Tables:
        """The same bundle whose requests include those sent from the plant floor."""
        return self.replaced(api_request=self.api_request.unionByName(self.floor_request.drop("phases")))

    # flat views of the nested documents
    @cached_property
    def phase(self) -> DataFrame:
        """One row per phase: recipe_id plus the phase's columns and its actions."""
        return (self.recipe_doc
                .select("recipe_id", F.explode("phases").alias("p"))
                .select("recipe_id", "p.phase_id", "p.phase_order", "p.duration_seconds",
                        "p.humidity", "p.temperature", "p.light", "p.actions"))

    @cached_property
    def phase_action(self) -> DataFrame:
        """One row per action of a recipe phase."""
        return (self.phase
                .select("recipe_id", "phase_id", F.explode("actions").alias("a"))
                .select("recipe_id", "phase_id", "a.action_id", "a.control_id", "a.action_type",
                        "a.start_offset_seconds", "a.duration_seconds"))

    @cached_property
    def fruit(self) -> DataFrame:
        """Fruits named by the recipe documents (the id fixes the name)."""
        return (self.recipe_doc.groupBy("fruit_id")
                .agg(F.min("fruit_name").alias("fruit_name")))

    @cached_property
    def policy(self) -> DataFrame:
        return self.policy_rule.drop("conditions", "actions")

    @cached_property
    def policy_condition(self) -> DataFrame:
        return (self.policy_rule
                .select("policy_id", F.explode("conditions").alias("c"))
                .select("c.condition_id", "policy_id", "c.sensor_id", "c.value", "c.cp_operator"))

    @cached_property
    def policy_action(self) -> DataFrame:
        return (self.policy_rule
                .select("policy_id", F.explode("actions").alias("a"))
                .select("a.action_id", "policy_id", "a.control_id", "a.action_type"))

    @cached_property
    def user_scope(self) -> DataFrame:
        """User grants as rows: (scope_id, app_user_id, area_id, dry_id), repeats kept."""
        return (self.app_user
                .select("app_user_id", F.explode("grants").alias("g"))
                .select("g.scope_id", "app_user_id", "g.area_id", "g.dry_id"))

    def requests(self, *actions: str) -> DataFrame:
        """Distinct API requests of the given actions.

        Copies of a request landed twice are identical, so one row per
        ``request_id`` is kept.
        """
        req = self.api_request
        if actions:
            req = req.where(F.col("action").isin(*actions))
        return req.dropDuplicates(["request_id"])

    def parsed_requests(self, actions: list[str], **fields: Column) -> DataFrame:
        """Distinct requests of ``actions`` with ``fields`` read from their body, parsed as ``_v``.

        The fields are read before copies are dropped: the optimizer then keeps them as columns
        instead of repeating the parsing in every later filter.
        """
        return (self.api_request.where(F.col("action").isin(actions))
                .withColumn("_v", F.try_parse_json("body"))
                .select("request_id", "ts", F.col("app_user_id").alias("caller"), "action", "target_id",
                        *[value.alias(name) for name, value in fields.items()])
                .dropDuplicates(["request_id"]))


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Typed, lazy scan of every plant table stored under ``location``."""
    return Tables(spark, location)
