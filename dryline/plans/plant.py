"""Access, listing, catalogue and report queries over one table folder.

Each function takes a Spark session and the folder holding the plant tables
and returns a lazy DataFrame. ``*_SQL`` constants state the same result in
plain SQL over views named like the tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dryline.operators import catalog, listings, reports, scope
from dryline.sources.tables import load_tables

# Email pattern of the admin user search report.
USER_SEARCH_PATTERN = "an%0"


def accessible_dryers(spark: SparkSession, location: str) -> DataFrame:
    return scope.accessible_dryers(load_tables(spark, location))


ACCESSIBLE_DRYERS_SQL = """
WITH g AS (SELECT u.app_user_id, x.area_id, x.dry_id
           FROM (SELECT app_user_id, unnest(grants) AS x FROM app_user
                 WHERE is_active AND NOT is_admin) u)
SELECT u.app_user_id, d.dry_id FROM app_user u, dryer d WHERE u.is_active AND u.is_admin
UNION
SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.dry_id = g.dry_id
UNION
SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.area_id = g.area_id
"""


def visible_areas(spark: SparkSession, location: str) -> DataFrame:
    return scope.visible_areas(load_tables(spark, location))


VISIBLE_AREAS_SQL = """
WITH g AS (SELECT u.app_user_id, x.area_id, x.dry_id
           FROM (SELECT app_user_id, unnest(grants) AS x FROM app_user
                 WHERE is_active AND NOT is_admin) u),
acc AS (SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.dry_id = g.dry_id
        UNION SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.area_id = g.area_id)
SELECT u.app_user_id, a.area_id, a.area_name FROM app_user u, area a
WHERE u.is_active AND u.is_admin
UNION ALL
SELECT DISTINCT acc.app_user_id, a.area_id, a.area_name
FROM acc JOIN dryer d USING (dry_id) JOIN area a ON a.area_id = d.area_id
"""


def user_grants(spark: SparkSession, location: str) -> DataFrame:
    return scope.user_grants(load_tables(spark, location))


def list_dryers(spark: SparkSession, location: str) -> DataFrame:
    return listings.list_dryers(load_tables(spark, location))


LIST_DRYERS_SQL = """
SELECT d.dry_id, d.dry_name, d.status, d.area_id, a.area_name,
       (SELECT count(*) FROM sensor_device s WHERE s.dry_id = d.dry_id) AS sensors,
       (SELECT count(*) FROM control_device c WHERE c.dry_id = d.dry_id) AS controls
FROM dryer d LEFT JOIN area a ON a.area_id = d.area_id
"""


def list_controls(spark: SparkSession, location: str) -> DataFrame:
    return listings.list_controls(load_tables(spark, location))


LIST_CONTROLS_SQL = """
SELECT c.control_id, c.control_name, c.control_type, c.status, c.dry_id, d.dry_name, d.area_id
FROM control_device c LEFT JOIN dryer d ON d.dry_id = c.dry_id
"""


def list_batches(spark: SparkSession, location: str) -> DataFrame:
    return listings.list_batches(load_tables(spark, location))


LIST_BATCHES_SQL = """
WITH g AS (SELECT u.app_user_id, x.area_id, x.dry_id
           FROM (SELECT app_user_id, unnest(grants) AS x FROM app_user
                 WHERE is_active AND NOT is_admin) u),
acc AS (SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.dry_id = g.dry_id
        UNION SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.area_id = g.area_id)
SELECT acc.app_user_id, b.batch_id, b.status, b.operation_mode, b.dry_id, b.recipe_id,
       b.created_at, b.start_time, b.end_time
FROM acc JOIN batch_run b ON b.dry_id = acc.dry_id
"""


def search_users(spark: SparkSession, location: str) -> DataFrame:
    return listings.search_users(load_tables(spark, location), USER_SEARCH_PATTERN)


SEARCH_USERS_SQL = """
SELECT app_user_id, app_user_name, email, is_admin, is_active, created_at
FROM app_user WHERE is_active AND email LIKE '%an%0%'
"""


def search_logs(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return listings.search_logs(t, listings.first_operator_with_dryers(t))


SEARCH_LOGS_SQL = """
WITH g AS (SELECT u.app_user_id, x.area_id, x.dry_id
           FROM (SELECT app_user_id, unnest(grants) AS x FROM app_user
                 WHERE is_active AND NOT is_admin) u),
acc AS (SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.dry_id = g.dry_id
        UNION SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.area_id = g.area_id),
u AS (SELECT min(app_user_id) AS app_user_id FROM acc),
vis AS (SELECT dry_id FROM acc JOIN u USING (app_user_id))
SELECT l.log_id, l.log_style, l.message, l.created_at, l.batch_id, l.sensor_id, l.control_id,
       l.app_user_id, l.value, b.dry_id
FROM plant_log l LEFT JOIN batch_run b ON b.batch_id = l.batch_id
WHERE (l.batch_id IS NULL AND EXISTS (SELECT 1 FROM vis))
   OR b.dry_id IN (SELECT dry_id FROM vis)
"""


def audit_logs(spark: SparkSession, location: str) -> DataFrame:
    return listings.audit_logs(load_tables(spark, location))


AUDIT_LOGS_SQL = """
SELECT log_id, log_style, message, created_at, app_user_id, batch_id, sensor_id FROM plant_log
WHERE log_style IN ('audit_login', 'audit_permission_change', 'audit_config_change')
"""


def list_fruits(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_fruits(load_tables(spark, location))


LIST_FRUITS_SQL = """
SELECT fruit_id, min(fruit_name) AS fruit_name, count(*) AS recipes,
       CAST(sum(CASE WHEN is_active THEN 1 ELSE 0 END) AS BIGINT) AS active_recipes
FROM recipe_doc GROUP BY fruit_id
"""


def list_recipes(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_recipes(load_tables(spark, location))


LIST_RECIPES_SQL = """
SELECT recipe_id, recipe_name, recipe_type, fruit_id, fruit_name, is_active, created_at,
       CAST(len(phases) AS INTEGER) AS phase_count,
       CAST(coalesce(list_sum([coalesce(p.duration_seconds, 0) FOR p IN phases]), 0) AS BIGINT)
         AS total_seconds
FROM recipe_doc
"""


def list_phase_actions(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_phase_actions(load_tables(spark, location))


LIST_PHASE_ACTIONS_SQL = """
WITH p AS (SELECT unnest(phases) AS p FROM recipe_doc),
a AS (SELECT p.phase_id AS phase_id, unnest(p.actions) AS a FROM p)
SELECT a.phase_id, a.a.action_id AS action_id, a.a.control_id AS control_id, c.control_name,
       c.control_type, a.a.action_type AS action_type,
       a.a.start_offset_seconds AS start_offset_seconds, a.a.duration_seconds AS duration_seconds
FROM a JOIN control_device c ON c.control_id = a.a.control_id
"""


def list_policies(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_policies(load_tables(spark, location))


LIST_POLICIES_SQL = """
WITH ph AS (SELECT recipe_id, unnest(phases).phase_id AS phase_id FROM recipe_doc)
SELECT r.policy_id, r.policy_type, r.policy_name, r.phase_id, ph.recipe_id, r.is_active,
       CAST(len(r.conditions) AS INTEGER) AS conditions, CAST(len(r.actions) AS INTEGER) AS actions
FROM policy_rule r JOIN ph ON ph.phase_id = r.phase_id
"""


def operations_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.operations_report(load_tables(spark, location))


OPERATIONS_REPORT_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS report_date, count(*) AS total_batches,
       count(*) FILTER (WHERE status = 'completed') AS completed_batches,
       count(*) FILTER (WHERE status = 'failed') AS failed_batches,
       count(*) FILTER (WHERE status = 'aborted') AS aborted_batches
FROM batch_run GROUP BY 1
"""


def incident_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.incident_report(load_tables(spark, location))


INCIDENT_REPORT_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS report_date,
       count(*) FILTER (WHERE log_style = 'sensor_trigger') AS threshold_triggers,
       count(*) FILTER (WHERE log_style = 'device_action') AS device_actions
FROM plant_log GROUP BY 1
"""


def device_utilization(spark: SparkSession, location: str) -> DataFrame:
    return reports.device_utilization(load_tables(spark, location))


DEVICE_UTILIZATION_SQL = """
SELECT c.control_id, c.control_name, c.control_type,
       count(l.log_id) FILTER (WHERE l.message LIKE '%-> active%') AS activate_count,
       count(l.log_id) FILTER (WHERE l.message LIKE '%-> inactive%') AS deactivate_count
FROM control_device c
LEFT JOIN plant_log l ON l.control_id = c.control_id AND l.log_style = 'device_action'
GROUP BY c.control_id, c.control_name, c.control_type
"""


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.quality_report(load_tables(spark, location))


QUALITY_REPORT_SQL = """
SELECT b.batch_id, b.dry_id,
       avg(l.value) FILTER (WHERE s.sensor_type = 'temperature') AS avg_temperature,
       avg(l.value) FILTER (WHERE s.sensor_type = 'humidity') AS avg_humidity,
       count(l.log_id) FILTER (WHERE l.log_style = 'device_action'
                               AND starts_with(l.message, 'Manual action')) AS manual_actions
FROM batch_run b
LEFT JOIN plant_log l ON l.batch_id = b.batch_id
LEFT JOIN sensor_device s ON s.sensor_id = l.sensor_id
GROUP BY b.batch_id, b.dry_id
"""


def performance_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.performance_report(load_tables(spark, location))


PERFORMANCE_REPORT_SQL = """
SELECT d.dry_id, d.dry_name, count(b.batch_id) AS total_batches,
       count(b.batch_id) FILTER (WHERE b.status = 'completed') AS completed_batches,
       CAST(round(avg(epoch_us(b.end_time) - epoch_us(b.start_time)) / 1e6) AS BIGINT)
         AS avg_duration_seconds
FROM dryer d LEFT JOIN batch_run b ON b.dry_id = d.dry_id
GROUP BY d.dry_id, d.dry_name
"""


def dashboard_overview(spark: SparkSession, location: str) -> DataFrame:
    return reports.dashboard_overview(load_tables(spark, location))


DASHBOARD_OVERVIEW_SQL = """
WITH g AS (SELECT u.app_user_id, x.area_id, x.dry_id
           FROM (SELECT app_user_id, unnest(grants) AS x FROM app_user
                 WHERE is_active AND NOT is_admin) u),
acc AS (SELECT u.app_user_id, d.dry_id FROM app_user u, dryer d WHERE u.is_active AND u.is_admin
        UNION SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.dry_id = g.dry_id
        UNION SELECT g.app_user_id, d.dry_id FROM g JOIN dryer d ON d.area_id = g.area_id),
dc AS (SELECT acc.app_user_id,
              count(*) FILTER (WHERE d.status = 'Running') AS running_dryers,
              count(*) FILTER (WHERE d.status = 'Idle') AS idle_dryers,
              count(*) FILTER (WHERE d.status = 'Maintenance') AS maintenance_dryers
       FROM acc JOIN dryer d USING (dry_id) GROUP BY 1),
bc AS (SELECT acc.app_user_id, count(*) AS runs,
              count(*) FILTER (WHERE b.status = 'running') AS running_batches,
              count(*) FILTER (WHERE b.status = 'completed') AS completed_batches,
              count(*) FILTER (WHERE b.status = 'failed') AS failed_batches
       FROM acc JOIN batch_run b USING (dry_id) GROUP BY 1),
lv AS (SELECT u.app_user_id, count(*) AS n,
              count(*) FILTER (WHERE l.log_style = 'sensor_trigger') AS trig
       FROM app_user u JOIN plant_log l ON u.is_active AND (u.is_admin OR l.batch_id IS NULL
            OR l.batch_id IN (SELECT b.batch_id FROM batch_run b JOIN acc
                              ON acc.dry_id = b.dry_id AND acc.app_user_id = u.app_user_id))
       GROUP BY 1)
SELECT u.app_user_id,
       coalesce(dc.running_dryers, 0) AS running_dryers,
       coalesce(dc.idle_dryers, 0) AS idle_dryers,
       coalesce(dc.maintenance_dryers, 0) AS maintenance_dryers,
       CASE WHEN dc.app_user_id IS NULL THEN 0 ELSE bc.running_batches END AS running_batches,
       CASE WHEN dc.app_user_id IS NULL THEN 0 ELSE bc.completed_batches END AS completed_batches,
       CASE WHEN dc.app_user_id IS NULL THEN 0 ELSE bc.failed_batches END AS failed_batches,
       CASE WHEN dc.app_user_id IS NULL AND NOT u.is_admin THEN 0.0
            WHEN coalesce(lv.n, 0) = 0 THEN 0.0 ELSE lv.trig / lv.n END AS threshold_alert_rate
FROM app_user u LEFT JOIN dc USING (app_user_id) LEFT JOIN bc USING (app_user_id)
LEFT JOIN lv USING (app_user_id)
WHERE u.is_active
"""


def alert_rate_by_dryer(spark: SparkSession, location: str) -> DataFrame:
    return reports.alert_rate_by_dryer(load_tables(spark, location))


ALERT_RATE_BY_DRYER_SQL = """
WITH c AS (SELECT b.dry_id, count(*) AS log_rows,
                  count(*) FILTER (WHERE l.log_style = 'sensor_trigger') AS triggers
           FROM plant_log l JOIN batch_run b ON b.batch_id = l.batch_id GROUP BY 1)
SELECT d.dry_id, d.area_id, coalesce(c.log_rows, 0) AS log_rows,
       coalesce(c.triggers, 0) AS triggers,
       CASE WHEN coalesce(c.log_rows, 0) = 0 THEN 0.0 ELSE c.triggers / c.log_rows END
         AS alert_rate
FROM dryer d LEFT JOIN c USING (dry_id)
"""


def alert_rate_by_area(spark: SparkSession, location: str) -> DataFrame:
    """Alert rate per area: trigger rows over all log rows of runs on its dryers."""
    return reports.alert_rate_by_area(load_tables(spark, location))


ALERT_RATE_BY_AREA_SQL = """
WITH c AS (SELECT d.area_id, count(*) AS log_rows,
                  count(*) FILTER (WHERE l.log_style = 'sensor_trigger') AS triggers
           FROM plant_log l JOIN batch_run b ON b.batch_id = l.batch_id
           JOIN dryer d ON d.dry_id = b.dry_id GROUP BY 1)
SELECT a.area_id, a.area_name, coalesce(c.log_rows, 0) AS log_rows,
       coalesce(c.triggers, 0) AS triggers,
       CASE WHEN coalesce(c.log_rows, 0) = 0 THEN 0.0 ELSE c.triggers / c.log_rows END
         AS alert_rate
FROM area a LEFT JOIN c USING (area_id)
"""


def alert_hourly_heatmap(spark: SparkSession, location: str) -> DataFrame:
    return reports.alert_hourly_heatmap(load_tables(spark, location))


ALERT_HOURLY_HEATMAP_SQL = """
WITH cells AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour_of_day
               FROM range(1, 8) r(w), range(0, 24) s(h)),
c AS (SELECT CAST(isodow(created_at AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
             CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
             count(*) FILTER (WHERE log_style = 'sensor_trigger') AS triggers,
             count(*) AS log_rows
      FROM plant_log GROUP BY 1, 2)
SELECT cells.weekday, cells.hour_of_day, coalesce(c.triggers, 0) AS triggers,
       coalesce(c.log_rows, 0) AS log_rows
FROM cells LEFT JOIN c USING (weekday, hour_of_day)
"""


def batch_status_shares(spark: SparkSession, location: str) -> DataFrame:
    return reports.batch_status_shares(load_tables(spark, location))


BATCH_STATUS_SHARES_SQL = """
WITH c AS (SELECT d.area_id, b.status, count(*) AS runs
           FROM batch_run b JOIN dryer d ON d.dry_id = b.dry_id GROUP BY 1, 2)
SELECT area_id, status, runs, runs / sum(runs) OVER (PARTITION BY area_id) AS share FROM c
"""


def batch_duration_rollup(spark: SparkSession, location: str) -> DataFrame:
    return reports.batch_duration_rollup(load_tables(spark, location))


BATCH_DURATION_ROLLUP_SQL = """
WITH r AS (SELECT b.fruit_id, d.area_id, b.dry_id, b.status,
                  (epoch_us(b.end_time) - epoch_us(b.start_time)) / 1e6 AS dur
           FROM batch_run b LEFT JOIN dryer d ON d.dry_id = b.dry_id)
SELECT CASE grouping(fruit_id, area_id, dry_id) WHEN 3 THEN 'fruit' WHEN 5 THEN 'area'
            WHEN 4 THEN 'dryer' ELSE 'all' END AS grouping_level,
       fruit_id, area_id, dry_id, count(*) AS runs,
       count(*) FILTER (WHERE status = 'completed') AS completed_runs,
       avg(dur) AS avg_duration_seconds
FROM r GROUP BY GROUPING SETS ((fruit_id), (area_id), (area_id, dry_id), ())
"""


def period_completion_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.period_completion_report(load_tables(spark, location))


PERIOD_COMPLETION_REPORT_SQL = """
WITH r AS (SELECT status, created_at AT TIME ZONE 'UTC' AS c FROM batch_run),
p AS (SELECT 'shift' AS grain,
             time_bucket(INTERVAL 8 HOUR, c, TIMESTAMP '1970-01-01 06:00:00') AS period_start,
             status FROM r
      UNION ALL SELECT 'week', date_trunc('week', c), status FROM r
      UNION ALL SELECT 'month', date_trunc('month', c), status FROM r)
SELECT grain, period_start AT TIME ZONE 'UTC' AS period_start, count(*) AS runs,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'aborted') AS aborted,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS completion_rate
FROM p GROUP BY 1, 2
"""


def user_audit_activity(spark: SparkSession, location: str) -> DataFrame:
    return reports.user_audit_activity(load_tables(spark, location))


USER_AUDIT_ACTIVITY_SQL = """
SELECT app_user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS activity_day,
       count(*) FILTER (WHERE log_style = 'audit_login') AS logins,
       count(*) FILTER (WHERE log_style = 'audit_permission_change') AS permission_changes,
       count(*) FILTER (WHERE log_style = 'audit_config_change') AS config_changes
FROM plant_log
WHERE log_style IN ('audit_login', 'audit_permission_change', 'audit_config_change')
  AND app_user_id IS NOT NULL
GROUP BY 1, 2
"""


def batch_run_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.batch_run_summary(load_tables(spark, location))


BATCH_RUN_SUMMARY_SQL = """
SELECT b.batch_id, b.dry_id, b.recipe_id, b.status,
       count(l.log_id) FILTER (WHERE l.log_style = 'batch_start') AS starts,
       count(l.log_id) FILTER (WHERE l.log_style = 'batch_pause') AS pauses,
       count(l.log_id) FILTER (WHERE l.log_style = 'batch_resume') AS resumes,
       count(l.log_id) FILTER (WHERE l.log_style = 'batch_running'
                               AND contains(l.message, ' entered phase ')) AS phase_entries,
       count(l.log_id) FILTER (WHERE l.log_style = 'sensor_trigger') AS triggers,
       count(l.log_id) FILTER (WHERE l.log_style = 'device_action') AS device_actions,
       min(l.created_at) AS first_event_at, max(l.created_at) AS last_event_at
FROM batch_run b LEFT JOIN plant_log l ON l.batch_id = b.batch_id
GROUP BY b.batch_id, b.dry_id, b.recipe_id, b.status
"""


def recipe_detail(spark: SparkSession, location: str) -> DataFrame:
    return catalog.recipe_detail(load_tables(spark, location))


RECIPE_DETAIL_SQL = """
WITH p AS (SELECT recipe_id, unnest(phases) AS p FROM recipe_doc),
ph AS (SELECT recipe_id, list({'phase_id': p.phase_id, 'phase_order': p.phase_order,
         'duration_seconds': p.duration_seconds, 'humidity': p.humidity, 'temperature': p.temperature,
         'light': p.light} ORDER BY p.phase_order NULLS LAST, p.phase_id NULLS LAST) AS phases
       FROM p GROUP BY 1),
a AS (SELECT recipe_id, p.phase_id AS phase_id, p.phase_order AS phase_order, unnest(p.actions) AS a FROM p),
ac AS (SELECT recipe_id, list({'phase_id': phase_id, 'action_id': a.action_id, 'control_id': a.control_id,
         'action_type': a.action_type, 'start_offset_seconds': a.start_offset_seconds,
         'duration_seconds': a.duration_seconds, 'control_name': control_name, 'control_type': control_type}
         ORDER BY phase_order NULLS LAST, phase_id NULLS LAST, a.start_offset_seconds NULLS LAST,
                  a.action_id NULLS LAST) AS actions
       FROM a JOIN control_device c ON c.control_id = a.a.control_id GROUP BY 1)
SELECT r.recipe_id, recipe_name, recipe_type, fruit_id, is_active, created_at,
       coalesce(ph.phases, []) AS phases, coalesce(ac.actions, []) AS actions
FROM recipe_doc r LEFT JOIN ph USING (recipe_id) LEFT JOIN ac USING (recipe_id)
"""


def operator_daily_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.operator_daily_report(load_tables(spark, location))


OPERATOR_DAILY_REPORT_SQL = """
WITH g AS (SELECT app_user_id, unnest(grants) AS g FROM app_user WHERE is_active AND NOT is_admin),
own AS (SELECT DISTINCT app_user_id, d.dry_id FROM g
        JOIN dryer d ON d.dry_id = g.g.dry_id OR d.area_id = g.g.area_id),
ev AS (SELECT dry_id, 'run' AS kind, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, status AS what
       FROM batch_run
       UNION ALL
       SELECT b.dry_id, CASE WHEN l.batch_id IS NULL THEN 'common' WHEN b.batch_id IS NULL THEN 'unknown'
                             ELSE 'log' END, CAST(l.created_at AT TIME ZONE 'UTC' AS DATE), log_style
       FROM plant_log l LEFT JOIN batch_run b ON b.batch_id = l.batch_id),
seen AS (SELECT u.app_user_id, ev.* FROM app_user u, ev WHERE u.is_active AND u.is_admin
         UNION ALL SELECT own.app_user_id, ev.* FROM own JOIN ev ON ev.dry_id = own.dry_id
         UNION ALL SELECT u.app_user_id, ev.* FROM (SELECT DISTINCT app_user_id FROM own) u, ev
                   WHERE kind = 'common')
SELECT app_user_id, d AS report_date, count(*) FILTER (WHERE kind = 'run') AS total_batches,
       count(*) FILTER (WHERE kind = 'run' AND what = 'completed') AS completed_batches,
       count(*) FILTER (WHERE kind = 'run' AND what = 'failed') AS failed_batches,
       count(*) FILTER (WHERE kind = 'run' AND what = 'aborted') AS aborted_batches,
       count(*) FILTER (WHERE kind <> 'run' AND what = 'sensor_trigger') AS threshold_triggers,
       count(*) FILTER (WHERE kind <> 'run' AND what = 'device_action') AS device_actions
FROM seen GROUP BY 1, 2
"""
