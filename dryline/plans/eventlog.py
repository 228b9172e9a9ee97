"""Event log queries: the whole log of the period, and the telemetry job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dryline.operators import eventlog
from dryline.plans.lifecycle import _us
from dryline.plans.maintenance import PERIOD_START
from dryline.plans.runs import PERIOD_END
from dryline.sources import sinks
from dryline.sources.tables import load_tables


def build_plant_log(spark: SparkSession, location: str) -> DataFrame:
    """Every event of the period as numbered log rows."""
    return eventlog.build_plant_log(load_tables(spark, location), _us(PERIOD_START),
                                    _us(PERIOD_END))


def ingest_telemetry(spark: SparkSession, location: str) -> DataFrame:
    """The telemetry job: appends log rows of accepted readings, rule triggers and switches and the messages to
    the devices, writes the table of latest values, and returns the log rows."""
    done = eventlog.ingest_telemetry(load_tables(spark, location))
    key = sinks.run_key(location, "ingest_telemetry")
    sinks.write_snapshot(done["latest"].drop("seq"), "sensor_latest", key)
    sinks.append(done["outbox"], "device_outbox", key)
    return spark.read.parquet(sinks.append(done["log"], "event_log", key))


def policy_switch_outbox(spark: SparkSession, location: str) -> DataFrame:
    """Broker messages telling devices the status fired policies switched them to."""
    t = load_tables(spark, location)
    return eventlog.switch_outbox(t, eventlog.policy_switches(t))
