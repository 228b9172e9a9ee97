"""Deadband filter: which readings update their sensor's value.

A sensor's first reading is accepted; a later one is accepted when it differs
from the *last accepted* value by at least the sensor's deadband width (NULL
counts as 0, so repeats pass). Each decision depends on the previous ones, so
this is an ordered fold per sensor, not a window.

Plan, built for sensors that carry a large share of all readings:

1. Write the readings once, range-partition them by (sensor_id, ts, seq) and
   sort within partitions. A hot sensor is spread over many consecutive
   partitions instead of landing in one task.
2. One map-only pass folds every partition as if each sensor started fresh
   in it, and writes the decisions, together with one summary row per
   partition: its first and last sensor and the last sensor's final state.
3. Only a sensor that continues across a partition boundary can be decided
   differently: it starts the next partition with the state the previous one
   ended in. Those states are chained from the summaries (one row per
   partition reaches the driver), and only the readings of a partition's
   first sensor are folded again from the carried-in state. A partition
   holding a single sensor passes its state on, so this repeats until no
   state changes. Folds from different start states agree from the first
   reading both accept, so it settles quickly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.session import written

OUTPUT_COLUMNS = ["seq", "sensor_id", "ts", "value", "updated", "reason"]
# ``updated`` is NULL for unknown sensors. ``_head``: the reading belongs to its partition's
# first sensor. The last two are set in summary rows only.
_DECIDED = {"updated": pa.bool_(), "_pid": pa.int64(), "_head": pa.bool_(), "_first": pa.int64(),
            "_width": pa.float64()}
_DECIDED_SQL = "updated boolean, _pid long, _head boolean, _first long, _width double"


class _End(NamedTuple):
    """First sensor of a partition, its last one, and that one's last accepted value and width."""

    first: int
    last: int
    value: float | None
    width: float


def _accept(values: list[float], width: float, last: float | None) -> tuple[list[int], float | None]:
    """Places of the accepted readings of one sensor, and its last accepted value."""
    accepted = []
    for i, value in enumerate(values):
        if last is None or abs(value - last) >= width:
            accepted.append(i)
            last = value
    return accepted, last


def _runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each stretch of rows with equal keys."""
    change = np.zeros(len(keys[0]) - 1, dtype=bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(keys[0])]
    return zip(cuts[:-1], cuts[1:])


def _schema(batch: pa.RecordBatch, columns: list[str]) -> pa.Schema:
    return pa.schema([*[batch.schema.field(c) for c in columns], *_DECIDED.items()])


def _decided(batch: pa.RecordBatch, columns: list[str], rows: np.ndarray, **decided: np.ndarray) -> pa.RecordBatch:
    """The ``rows`` of ``batch`` that are readings, with their decisions."""
    out = {c: batch.column(c) for c in columns}
    out |= {c: pa.array(decided[c], typ) if c in decided else pa.nulls(batch.num_rows, typ)
            for c, typ in _DECIDED.items()}
    found = pa.RecordBatch.from_pydict(out, schema=_schema(batch, columns))
    return found if rows.all() else found.filter(pa.array(rows))


def _summary(schema: pa.Schema, pid: int, end: _End) -> pa.RecordBatch:
    row = {"_pid": pid, "_first": end.first, "sensor_id": end.last, "value": end.value, "_width": end.width}
    return pa.RecordBatch.from_pylist([row], schema=schema)


def _fold(columns: list[str], accepted_only: bool):
    """Fold the sorted rows of one partition, each sensor from its seed if it has one.

    With ``accepted_only``, rejected readings are returned only for the partition's first
    sensor, which may have to be folded again."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = TaskContext.get().partitionId()
        first = current = last = width = schema = None
        for batch in batches:
            if not batch.num_rows:
                continue
            sensor = batch.column("sensor_id").fill_null(0).to_numpy(zero_copy_only=False)
            known = batch.column("width").is_valid().to_numpy(zero_copy_only=False)
            seed = (batch.column("_seed").to_numpy(zero_copy_only=False) if "_seed" in batch.schema.names
                    else np.zeros(batch.num_rows, dtype=bool))
            widths = batch.column("width").to_numpy(zero_copy_only=False)
            values = batch.column("value").to_numpy(zero_copy_only=False).tolist()
            updated, head = np.zeros(batch.num_rows, dtype=bool), np.zeros(batch.num_rows, dtype=bool)
            for start, end in _runs(sensor, known):
                if not known[start]:
                    continue
                if sensor[start] != current:
                    current, last, width = int(sensor[start]), None, float(widths[start])
                    first = current if first is None else first
                head[start:end] = current == first
                if seeds := int(seed[start:end].sum()):
                    start += seeds
                    last = values[start - 1]
                accepted, last = _accept(values[start:end], width, last)
                updated[np.array(accepted, dtype=int) + start] = True
            schema = _schema(batch, columns)
            rows = ~seed & (updated | head) if accepted_only else ~seed
            yield _decided(batch, columns, rows, updated=np.ma.array(updated, mask=~known), _head=head,
                           _pid=np.full(batch.num_rows, pid))
        if first is not None:
            yield _summary(schema, pid, _End(first, current, last, width))
    return fold


def _fold_again(columns: list[str], ends: dict[int, _End], carry: dict[int, tuple[int, float, float]]):
    """Fold first sensors again, sorted by partition, from the states carried into their partitions."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = last = schema = None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = _schema(batch, columns)
            pids = batch.column("_pid").to_numpy()
            values = batch.column("value").to_numpy(zero_copy_only=False).tolist()
            updated = np.zeros(batch.num_rows, dtype=bool)
            for start, end in _runs(pids):
                if pids[start] != pid:
                    if pid is not None:
                        yield _summary(schema, pid, ends[pid]._replace(value=last))
                    pid = int(pids[start])
                    last = carry[pid][1]
                accepted, last = _accept(values[start:end], carry[pid][2], last)
                updated[np.array(accepted, dtype=int) + start] = True
            yield _decided(batch, columns, np.ones(batch.num_rows, dtype=bool), updated=updated, _pid=pids)
        if pid is not None:
            yield _summary(schema, pid, ends[pid]._replace(value=last))
    return fold


def _chain(ends: dict[int, _End]) -> dict[int, tuple[int, float, float]]:
    """(sensor, last accepted value, width) carried into each partition whose first sensor began before it."""
    order = sorted(ends)
    return {pid: (ends[before].last, ends[before].value, ends[before].width)
            for before, pid in zip(order, order[1:]) if ends[before].last == ends[pid].first}


def _ends(decided: DataFrame) -> dict[int, _End]:
    rows = decided.where(F.col("_first").isNotNull()).select("_pid", "_first", "sensor_id", "value", "_width")
    return {r[0]: _End(*r[1:]) for r in rows.collect()}


def deadband(readings: DataFrame, sensors: DataFrame, initial: DataFrame | None = None,
             partitions: int | None = None, keep: tuple[str, ...] = (), accepted_only: bool = False) -> DataFrame:
    """Decide ``updated`` and ``reason`` for every reading.

    ``readings``: seq, sensor_id, ts, value. ``sensors``: sensor_id, threshold.
    ``initial``: optional (sensor_id, last_value) state carried in from an
    earlier run; the first reading is then compared with it. Readings of
    unknown sensors get reason ``sensor_not_found`` and change nothing.
    ``keep`` names further columns of ``readings`` to return. Readings without
    a value are left out. ``accepted_only`` returns only the readings that
    update their sensor; the others are then not written.
    """
    spark = readings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["seq", "sensor_id", "ts", "value", *keep]
    # Only readings of unknown sensors have no width.
    widths = sensors.select("sensor_id", F.coalesce("threshold", F.lit(0.0)).alias("width"))
    # Finding the partitions' bounds reads the readings once more, so they are written first.
    rows = (written(readings.select(*columns)).where(F.col("value").isNotNull())
            .join(widths, "sensor_id", "left").select(*columns, "width"))
    order = ["sensor_id", "ts", "seq"]
    if initial is not None:
        seeds = (initial.where(F.col("last_value").isNotNull()).join(widths, "sensor_id")
                 .select("sensor_id", F.col("last_value").alias("value"), "width",
                         F.lit(True).alias("_seed")))
        rows = rows.withColumn("_seed", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
        order.insert(1, F.col("_seed").desc())
    parts = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in readings.select(*columns).schema)
    schema = f"{types}, {_DECIDED_SQL}"
    fresh = written(parts.mapInArrow(_fold(columns, accepted_only), schema))

    ends = _ends(fresh)
    carry, settled, again = {}, {}, {}
    while (chained := _chain(ends)) != carry:
        # A state changes only behind a partition with a single sensor that was folded again.
        changed = {pid: state for pid, state in chained.items() if carry.get(pid) != state}
        heads = fresh.where(F.col("_head") & F.col("_pid").isin(list(changed)))
        heads = (heads.select(*columns, "_pid").repartition(min(n, len(changed)), "_pid")
                 .sortWithinPartitions("_pid", "ts", "seq"))
        redone = written(heads.mapInArrow(_fold_again(columns, ends, changed), schema))
        ends |= {pid: end for pid, end in _ends(redone).items() if end.first == end.last}
        again |= dict.fromkeys(changed, len(settled))
        settled[len(settled)] = redone
        carry = chained

    decided = fresh.where(F.col("_first").isNull())
    if again:
        decided = decided.where(~(F.col("_head") & F.col("_pid").isin(list(again))))
    for k, redone in settled.items():
        if last := [pid for pid, at in again.items() if at == k]:
            decided = decided.unionByName(redone.where(F.col("_first").isNull() & F.col("_pid").isin(last)))
    updated = F.col("updated")
    if accepted_only:
        decided = decided.where(updated)
    reason = (F.when(updated.isNull(), F.lit("sensor_not_found"))
              .when(~updated, F.lit("below_sensor_threshold")))
    return decided.select("seq", "sensor_id", "ts", "value", F.coalesce(updated, F.lit(False)).alias("updated"),
                          reason.alias("reason"), *keep)
