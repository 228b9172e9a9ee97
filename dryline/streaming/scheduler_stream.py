"""The plant's scheduler as a continuous job over the request streams.

Every dryer is kept as saved state with its runs and what is due next. When both request streams have passed a
moment by an hour, nothing can change what happened before it: the requests up to then are applied, and runs
start, skip, enter phases and end by themselves, also on dryers that nobody sends requests to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.functions.time import micros
from dryline.operators import lifecycle
from dryline.operators.lifecycle import EVENT_SCHEMA, SECOND
from dryline.schemas import TABLES
from dryline.sources.tables import Tables
from dryline.streaming.telemetry_stream import (CLOCK_SCHEMA, HOUR_US, MergedReadingsJob, StreamPaths, keep_on_time,
                                                table_stream)

REQUEST_TABLES = ("api_request", "floor_request")
EVENTS = ("auto_start", "auto_skip", "auto_fail", "phase_entry", "auto_complete")
#: ``event_us`` is the moment an event was due, which may lie before the opening.
OUTPUT_SCHEMA = f"{EVENT_SCHEMA}, event_us long, state string"
TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def request_sources(spark: SparkSession, location: str, api_files: int | None = None,
                    floor_files: int | None = None) -> DataFrame:
    """Requests from the API and the plant floor as one stream; ``source`` names their table."""
    api, floor = (table_stream(spark, location, table, files).withColumn("source", F.lit(table))
                  for table, files in zip(REQUEST_TABLES, (api_files, floor_files), strict=True))
    return api.unionByName(floor.drop("phases"))


def _due_at(run: dict, event: dict) -> int:
    """When the schedule had ``event``, counted from the run's last start."""
    if event["kind"] == "auto_skip":
        return event["scheduled_us"]
    if event["kind"] in ("auto_start", "auto_fail"):
        return event["start_us"]
    steps = run["phases"]
    at = steps[-1][1] if event["kind"] == "auto_complete" else next(
        step[0] for step in steps if (step[2], step[3]) == (event["phase_order"], event["phase_id"]))
    return event["start_us"] + max(0, at - event["elapsed_seconds"]) * SECOND


class SchedulerJob(MergedReadingsJob):
    """Scheduler events, each once, with the saved state of every dryer."""

    def __init__(self, t: Tables, paths: StreamPaths, opening_us: int, end_us: int):
        super().__init__(t, paths)
        self.opening_us, self.end_us = opening_us, end_us

    def fold(self, requests: DataFrame, states: DataFrame | None, until_us: int) -> DataFrame:
        """Events before ``until_us`` and, as rows of the kind ``state``, the dryers as they are then."""
        opening_us = self.opening_us
        schema = pa.schema([(name, TYPES[kind]) for name, kind in (f.split() for f in OUTPUT_SCHEMA.split(", "))])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = []
            for dryer, request in lifecycle.dryers_in_order(batches, opening_us):
                if request is None:
                    dryer.advance(until_us - 1)
                else:
                    dryer.request(request)
                rows += [{**e, "event_us": _due_at(dryer.runs[e["batch_id"]], e)} for e in dryer.out
                         if e["kind"] in EVENTS]
                dryer.out.clear()
                if request is None:
                    rows.append({"dry_id": dryer.dry_id, "kind": "state", "state": dryer.saved()})
                if len(rows) >= lifecycle.OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

        none = self.spark.createDataFrame([], TABLES["floor_request"])
        t = self.t.replaced(api_request=requests.select(TABLES["api_request"].names), floor_request=none)
        return (lifecycle.resumed(t, states, 0, until_us).repartition("dry_id")
                .sortWithinPartitions("dry_id", "prio", "ts_us", "request_id").mapInArrow(run, OUTPUT_SCHEMA))

    def saved(self, epoch: int | None) -> tuple[DataFrame | None, DataFrame]:
        """(the dryers, the requests still waiting) as ``epoch`` left them."""
        waiting = TABLES["api_request"].simpleString()[len("struct<"):-1].replace(":", " ")
        states = None if epoch is None else self.store.read("dryers", epoch, "dry_id long, state string")
        return states, self.store.read("waiting", epoch, waiting)

    def run_batch(self, batch: DataFrame, epoch: int) -> None:
        prev = self.store.last_epoch(before=epoch)
        clocks = {r["source"]: r["max_us"] for r in self.store.read("clocks", prev, CLOCK_SCHEMA).collect()}
        states, pending = self.saved(prev)
        for table in REQUEST_TABLES:
            landed = batch.where(F.col("source") == table).withColumnRenamed("request_id", "seq")
            kept, clocks[table] = keep_on_time(landed, clocks.get(table))
            pending = pending.unionByName(kept.withColumnRenamed("seq", "request_id").select(pending.columns))
        known = None if None in clocks.values() else min(clocks.values())
        until = self.opening_us if known is None else min(max(known - HOUR_US, self.opening_us), self.end_us)
        self.store.write("folded", epoch, self.fold(pending, states, until))
        folded = self.store.read("folded", epoch, OUTPUT_SCHEMA)
        self.store.write("dryers", epoch, folded.where("kind = 'state'").select("dry_id", "state"))
        self.publish(epoch, folded.where("kind <> 'state'").drop("state"))
        self.store.write("waiting", epoch, pending.where(micros("ts") >= until))
        self.store.write("clocks", epoch, self.spark.createDataFrame(list(clocks.items()), CLOCK_SCHEMA))
        self.store.commit(epoch, known)

    def publish(self, epoch: int, events: DataFrame) -> None:
        """Append the events, their log rows, and the device actions of the phases entered."""
        from dryline.operators import eventlog
        self.append("events", epoch, events)
        self.append("log", epoch, eventlog.lifecycle_events(self.t, events))
        devices = self.t.control_device.select("control_id", "dry_id")
        self.append("device_actions", epoch, events.where("kind = 'phase_entry'")
                    .join(self.t.phase_action.drop("recipe_id"), "phase_id").join(devices, ["control_id", "dry_id"])
                    .select("batch_id", "phase_id", "action_id", "control_id", "action_type",
                            F.timestamp_micros("ts_us").alias("issued_at")))

    def result(self) -> DataFrame:
        """All events of the period; those of the last hour as they stand."""
        last = self.store.last_epoch()
        states, waiting = self.saved(last)
        tail = self.fold(waiting, states, self.end_us).where("kind <> 'state'").drop("state")
        events = self.appended("events", f"{EVENT_SCHEMA}, event_us long", last).unionByName(tail)
        return events.select("batch_id", F.col("kind").alias("event"), F.timestamp_micros("event_us").alias("event_ts"),
                             "phase_id", "dry_id")
