"""Review queries: alarm conditions, contested devices, use of access rights and the
dashboard's filter cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.functions.time import ts_lit
from dryline.operators import phases, reviews, rules
from dryline.operators import telemetry as tm
from dryline.plans.rules import evaluations
from dryline.plans.runs import PERIOD_END
from dryline.sources.tables import load_tables


def dashboard_filter_cube(spark: SparkSession, location: str) -> DataFrame:
    return reviews.dashboard_filter_cube(load_tables(spark, location))


DASHBOARD_FILTER_CUBE_SQL = """
WITH l AS (SELECT batch_id, count(*) AS n, count(*) FILTER (log_style = 'sensor_trigger') AS k
           FROM plant_log GROUP BY 1),
r AS (SELECT CAST(b.created_at AT TIME ZONE 'UTC' AS DATE) AS report_date, d.area_id, b.dry_id, b.fruit_id,
             b.operation_mode, b.status, epoch_us(b.end_time) - epoch_us(b.start_time) AS us,
             coalesce(l.n, 0) AS n, coalesce(l.k, 0) AS k
      FROM batch_run b LEFT JOIN dryer d USING (dry_id) LEFT JOIN l ON l.batch_id = b.batch_id)
SELECT concat_ws(',', CASE WHEN grouping(report_date) = 0 THEN 'report_date' END,
                 CASE WHEN grouping(area_id) = 0 THEN 'area_id' END,
                 CASE WHEN grouping(dry_id) = 0 THEN 'dry_id' END,
                 CASE WHEN grouping(fruit_id) = 0 THEN 'fruit_id' END,
                 CASE WHEN grouping(operation_mode) = 0 THEN 'operation_mode' END) AS filter_set,
       report_date, area_id, dry_id, fruit_id, operation_mode, count(*) AS runs,
       count(*) FILTER (status = 'running') AS running_runs,
       count(*) FILTER (status = 'completed') AS completed_runs,
       count(*) FILTER (status = 'failed') AS failed_runs, count(*) FILTER (status = 'aborted') AS aborted_runs,
       avg(us) / 1e6 AS avg_duration_seconds, CAST(sum(n) AS BIGINT) AS log_rows,
       CAST(sum(k) AS BIGINT) AS triggers, coalesce(sum(k) / nullif(sum(n), 0), 0.0) AS alert_rate
FROM r GROUP BY CUBE (report_date, area_id, dry_id, fruit_id, operation_mode)
"""


def alarm_chatter_report(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return reviews.alarm_chatter_report(t, tm.deadband_filter(t).where(F.col("updated")), ts_lit(PERIOD_END))


def device_override_report(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return reviews.device_override_report(t, rules.policy_device_actions(t, evaluations(t, rules.sensors_of_rules(t))),
                                          phases.phase_entry_actions(t, ts_lit(PERIOD_END)))


def access_usage_review(spark: SparkSession, location: str) -> DataFrame:
    return reviews.access_usage_review(load_tables(spark, location))


ACCESS_USAGE_REVIEW_SQL = """
WITH q AS (SELECT DISTINCT request_id, ts, app_user_id, action, target_id, body
           FROM (SELECT * FROM api_request UNION ALL BY NAME SELECT * EXCLUDE (phases) FROM floor_request)),
d AS (SELECT q.*, CASE
        WHEN action = 'batch_create' THEN try_cast(json_extract_string(body, '$.dry_id') AS BIGINT)
        WHEN action IN ('dryer_patch', 'dryer_delete', 'sensor_create', 'control_create') THEN target_id
        WHEN action LIKE 'batch\\_%' ESCAPE '\\' OR action LIKE 'threshold\\_%' ESCAPE '\\'
          THEN (SELECT b.dry_id FROM batch_run b WHERE b.batch_id = target_id)
        WHEN action IN ('control_execute', 'control_delete')
          THEN (SELECT c.dry_id FROM control_device c WHERE c.control_id = target_id)
        WHEN action IN ('sensor_patch', 'sensor_delete')
          THEN (SELECT s.dry_id FROM sensor_device s WHERE s.sensor_id = target_id) END AS dry_id FROM q),
g AS (SELECT DISTINCT u.app_user_id, y.dry_id
      FROM (SELECT app_user_id, unnest(grants) AS g FROM app_user WHERE is_active AND NOT is_admin) u
      JOIN dryer y ON y.dry_id = u.g.dry_id OR y.area_id = u.g.area_id),
past AS (SELECT dry_id, unnest(past_grants) AS p FROM dryer_opening),
s AS (SELECT d.app_user_id, d.dry_id, d.ts,
             u.is_active AND (EXISTS (FROM g WHERE g.app_user_id = d.app_user_id AND g.dry_id = d.dry_id)
               OR EXISTS (FROM past WHERE past.dry_id = d.dry_id AND past.p.app_user_id = d.app_user_id
                          AND past.p.granted_at <= d.ts AND d.ts < past.p.revoked_at)) AS ok
      FROM d JOIN app_user u USING (app_user_id) WHERE NOT u.is_admin AND d.dry_id IN (SELECT dry_id FROM dryer)),
n AS (SELECT app_user_id, dry_id, count(*) AS requests, count(*) FILTER (NOT ok) AS bad,
             max(ts) FILTER (ok) AS last_used_at FROM s GROUP BY 1, 2)
SELECT app_user_id, dry_id, g.dry_id IS NOT NULL AS has_access, coalesce(requests, 0) AS requests,
       coalesce(bad, 0) AS requests_without_access, last_used_at
FROM n FULL JOIN g USING (app_user_id, dry_id)
"""
