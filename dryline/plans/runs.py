"""Run clock queries: phase timelines, progress and the scheduler's tick decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.functions.time import add_seconds, ts_lit
from dryline.operators import phases, snapshots
from dryline.sources import sinks
from dryline.sources.tables import Tables, load_tables

# End of the reporting period: the clock at which progress and ticks are evaluated.
PERIOD_END = "2026-03-30 00:00:00"
# The scheduler tick at which due runs are started.
START_TICK = "2026-03-30 12:00:00"
# Seconds between two scheduler ticks when nothing says when the last one ran.
POLL_SECONDS = 10


def phase_timeline(spark: SparkSession, location: str) -> DataFrame:
    return phases.phase_timeline(load_tables(spark, location))


PHASE_TIMELINE_SQL = """
WITH p AS (SELECT recipe_id, unnest(phases) AS p FROM recipe_doc),
f AS (SELECT recipe_id, p.phase_id AS phase_id, p.phase_order AS phase_order,
             p.duration_seconds AS duration_seconds FROM p)
SELECT recipe_id, phase_id, phase_order, duration_seconds,
       CAST(coalesce(sum(duration_seconds) OVER (PARTITION BY recipe_id ORDER BY phase_order,
            phase_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start_s,
       CAST(coalesce(sum(duration_seconds) OVER (PARTITION BY recipe_id ORDER BY phase_order,
            phase_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            + duration_seconds AS BIGINT) AS end_s,
       CAST(sum(duration_seconds) OVER (PARTITION BY recipe_id) AS BIGINT) AS total_s,
       row_number() OVER (PARTITION BY recipe_id ORDER BY phase_order, phase_id) = 1 AS is_first,
       row_number() OVER (PARTITION BY recipe_id ORDER BY phase_order DESC, phase_id DESC) = 1
         AS is_last
FROM f
"""


def batch_progress(spark: SparkSession, location: str) -> DataFrame:
    return phases.batch_progress(load_tables(spark, location), ts_lit(PERIOD_END))


BATCH_PROGRESS_SQL = """
WITH p AS (SELECT recipe_id, unnest(phases) AS p FROM recipe_doc),
f AS (SELECT recipe_id, p.phase_id AS phase_id, p.phase_order AS phase_order,
             p.duration_seconds AS d FROM p),
tl AS (SELECT *, coalesce(sum(d) OVER (PARTITION BY recipe_id ORDER BY phase_order, phase_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + d AS end_s,
              sum(d) OVER (PARTITION BY recipe_id) AS total_s,
              row_number() OVER (PARTITION BY recipe_id ORDER BY phase_order, phase_id) AS rn
       FROM f),
tot AS (SELECT recipe_id, max(total_s) AS total_s, max(rn) AS n FROM tl GROUP BY 1),
b AS (SELECT batch_id, status, recipe_id,
             CASE WHEN status IN ('running', 'paused') THEN elapsed_seconds
                  + CASE WHEN status = 'running' AND start_time IS NOT NULL THEN
                      greatest(0, floor((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00')
                                         - epoch_us(start_time)) / 1e6)) ELSE 0 END
                  ELSE 0 END AS elapsed
      FROM batch_run),
cur AS (SELECT b.batch_id,
               coalesce(min(tl.rn) FILTER (WHERE b.elapsed <= tl.end_s), max(tl.rn)) AS rn
        FROM b JOIN tl ON tl.recipe_id = b.recipe_id
        WHERE b.status IN ('running', 'paused') GROUP BY 1)
SELECT b.batch_id, b.status, CAST(b.elapsed AS BIGINT) AS elapsed_seconds, tl.phase_id,
       tl.phase_order, CAST(coalesce(tot.total_s, 0) AS BIGINT) AS total_duration_seconds,
       CAST(CASE WHEN tl.phase_id IS NULL THEN 0 ELSE greatest(0, tl.end_s - b.elapsed) END
            AS BIGINT) AS phase_remaining_seconds,
       CAST(CASE WHEN b.status IN ('running', 'paused')
                 THEN greatest(0, coalesce(tot.total_s, 0) - b.elapsed) ELSE 0 END AS BIGINT)
         AS total_remaining_seconds
FROM b LEFT JOIN cur USING (batch_id) LEFT JOIN tot ON tot.recipe_id = b.recipe_id
LEFT JOIN tl ON tl.recipe_id = b.recipe_id AND tl.rn = cur.rn
"""


def _tick_tables(spark: SparkSession, location: str, chain: str | None, version: str) -> Tables:
    """The stored tables, or those that the tick before ``version`` left in ``chain``."""
    t = load_tables(spark, location)
    known = sinks.versions(spark, chain, version) if chain else []
    return t.replaced(**{name: spark.read.parquet(path) for name, path in known[-1][1].items()}
                      ) if known else t


def _write_tick(spark: SparkSession, effects: dict[str, DataFrame], key: str, chain: str | None,
                version: str) -> None:
    paths = {name: sinks.write_snapshot(effects[name], name, key) for name in ("batch_run", "dryer")}
    sinks.append(effects["log"], "scheduler_log", key)
    sinks.append(effects["phase_actions"], "phase_actions_issued", key)
    if chain:
        sinks.publish(spark, chain, version, paths)


def advance_scheduled_batches(spark: SparkSession, location: str, as_of: str = PERIOD_END,
                              chain: str | None = None) -> DataFrame:
    """Scheduler tick at ``as_of``: decide every running scheduled run, write the new run and dryer
    tables, and append batch_end and phase-entry log rows and the entered phases' device actions.

    Ticks that name the same ``chain`` build on each other: each reads the tables that the one
    before it wrote and covers the time since the last advance tick, or ``POLL_SECONDS`` for the
    first. Repeating a tick replaces its own results.
    """
    version = f"{as_of} advance"
    t = _tick_tables(spark, location, chain, version)
    earlier = [v for v, _ in sinks.versions(spark, chain, version) if v.endswith(" advance")
               ] if chain else []
    since = ts_lit(earlier[-1].removesuffix(" advance")) if earlier else add_seconds(
        ts_lit(as_of), F.lit(-POLL_SECONDS))
    decisions = phases.advance_scheduled_batches(t, ts_lit(as_of))
    key = sinks.run_key(location, "advance_scheduled_batches", as_of, *filter(None, [chain]))
    _write_tick(spark, snapshots.advance_tick(t, decisions, ts_lit(as_of), since), key, chain, version)
    return decisions


ADVANCE_SCHEDULED_BATCHES_SQL = """
WITH p AS (SELECT recipe_id, unnest(phases) AS p FROM recipe_doc),
f AS (SELECT recipe_id, p.phase_id AS phase_id, p.phase_order AS phase_order,
             p.duration_seconds AS d FROM p),
tl AS (SELECT *, coalesce(sum(d) OVER (PARTITION BY recipe_id ORDER BY phase_order, phase_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_s,
              sum(d) OVER (PARTITION BY recipe_id) AS total_s,
              row_number() OVER (PARTITION BY recipe_id ORDER BY phase_order, phase_id) AS rn
       FROM f),
tot AS (SELECT recipe_id, max(total_s) AS total_s FROM tl GROUP BY 1),
b AS (SELECT batch_id, dry_id, recipe_id,
             elapsed_seconds + coalesce(greatest(0, floor((epoch_us(TIMESTAMPTZ
               '2026-03-30 00:00:00+00') - epoch_us(start_time)) / 1e6)), 0) AS elapsed
      FROM batch_run WHERE status = 'running' AND operation_mode = 'scheduled'),
o AS (SELECT b.*, CASE WHEN tot.recipe_id IS NULL THEN 'failed'
                      WHEN b.elapsed >= tot.total_s THEN 'completed' ELSE 'running' END AS outcome
      FROM b LEFT JOIN tot USING (recipe_id)),
ph AS (SELECT o.batch_id, max(tl.rn) AS rn FROM o JOIN tl USING (recipe_id)
       WHERE tl.start_s <= o.elapsed GROUP BY 1)
SELECT o.batch_id, o.dry_id, CAST(o.elapsed AS BIGINT) AS elapsed_seconds, o.outcome,
       CASE WHEN o.outcome = 'running' THEN tl.phase_order END AS phase_order,
       CASE WHEN o.outcome = 'running' THEN 'Running' ELSE 'Idle' END AS dryer_status
FROM o LEFT JOIN ph USING (batch_id) LEFT JOIN tl ON tl.recipe_id = o.recipe_id AND tl.rn = ph.rn
"""


def start_due_batches(spark: SparkSession, location: str, as_of: str = START_TICK,
                      chain: str | None = None) -> DataFrame:
    """Scheduler tick at ``as_of``: start due runs on idle dryers, write the new
    run and dryer tables, append start and skip log rows and the first phase's
    device actions. Ticks of the same ``chain`` build on each other."""
    version = f"{as_of} start"
    t = _tick_tables(spark, location, chain, version)
    decisions = phases.start_due_batches(t, ts_lit(as_of))
    key = sinks.run_key(location, "start_due_batches", as_of, *filter(None, [chain]))
    _write_tick(spark, snapshots.start_tick(t, decisions, ts_lit(as_of)), key, chain, version)
    return decisions


START_DUE_BATCHES_SQL = """
WITH p AS (SELECT recipe_id, unnest(phases) AS p FROM recipe_doc),
first AS (SELECT recipe_id, arg_min(p.phase_id, (p.phase_order, p.phase_id)) AS first_phase_id
          FROM p GROUP BY 1),
due AS (SELECT b.batch_id, b.dry_id, b.recipe_id, b.scheduled_start_time, d.status AS ds,
               row_number() OVER (PARTITION BY b.dry_id ORDER BY b.scheduled_start_time,
                                  b.batch_id) AS rk
        FROM batch_run b LEFT JOIN dryer d ON d.dry_id = b.dry_id
        WHERE b.status = 'pending' AND b.operation_mode = 'scheduled'
          AND b.scheduled_start_time <= TIMESTAMPTZ '2026-03-30 12:00:00+00')
SELECT due.batch_id, due.dry_id, due.scheduled_start_time,
       CASE WHEN ds = 'Idle' AND rk = 1 THEN 'started' ELSE 'skipped' END AS outcome,
       CASE WHEN ds = 'Idle' AND rk = 1 THEN first.first_phase_id END AS first_phase_id
FROM due LEFT JOIN first USING (recipe_id)
"""


def phase_entry_actions(spark: SparkSession, location: str) -> DataFrame:
    return phases.phase_entry_actions(load_tables(spark, location), ts_lit(PERIOD_END))


def timed_phase_actions(spark: SparkSession, location: str) -> DataFrame:
    return phases.timed_phase_actions(load_tables(spark, location), ts_lit(PERIOD_END))
