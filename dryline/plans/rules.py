"""Rule and device queries: policy evaluation, policy switches, hit counts,
manual commands, replayed device status and the device outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.functions.time import ts_lit
from dryline.operators import controls, rules
from dryline.operators import telemetry as tm
from dryline.plans.changes import ACCESS_SQL
from dryline.plans.runs import PERIOD_END
from dryline.sources.tables import Tables, load_tables


def evaluations(t: Tables, sensors: DataFrame | None = None) -> DataFrame:
    """Policy evaluations of every accepted broker reading inside a run; of ``sensors`` only, if given."""
    accepted = tm.deadband_filter(t, tm.mapped_messages(t, sensors=sensors), accepted_only=True)
    attached = tm.attach_running_batch(t, accepted)
    return rules.evaluate_policies(t, attached, accepted)


def evaluate_policies(spark: SparkSession, location: str) -> DataFrame:
    return evaluations(load_tables(spark, location)).drop("dry_id", "ts")


def policy_device_actions(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return rules.policy_device_actions(t, evaluations(t, rules.sensors_of_rules(t)))


def policy_hit_counts(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return rules.policy_hit_counts(t, evaluations(t))


def manual_control_actions(spark: SparkSession, location: str) -> DataFrame:
    return controls.manual_control_actions(load_tables(spark, location))


MANUAL_CONTROL_ACTIONS_SQL = "WITH" + ACCESS_SQL + """,
r AS (SELECT DISTINCT ON (request_id) * FROM api_request WHERE action = 'batch_control'),
p AS (SELECT r.*,
             coalesce(json_type(body, '$.control_id'), 'NULL') <> 'NULL' AS has_c,
             CASE WHEN json_type(body, '$.control_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract(body, '$.control_id') AS DOUBLE)
                  WHEN json_type(body, '$.control_id') = 'VARCHAR'
                  THEN try_cast(trim(json_extract_string(body, '$.control_id')) AS DOUBLE)
             END AS c,
             CASE WHEN json_type(body, '$.action_type') = 'VARCHAR'
                  THEN json_extract_string(body, '$.action_type') END AS action_type
      FROM r),
q AS (SELECT p.request_id, p.ts, p.target_id AS batch_id,
             CASE WHEN p.c = floor(p.c) THEN CAST(p.c AS BIGINT) END AS control_id,
             p.action_type, p.has_c, b.batch_id AS run_known, b.dry_id AS run_dry,
             b.operation_mode, b.start_time, b.end_time, d.control_id AS ctrl_known,
             d.dry_id AS ctrl_dry, a.app_user_id AS ok
      FROM p LEFT JOIN batch_run b ON b.batch_id = p.target_id
      LEFT JOIN control_device d
        ON d.control_id = CASE WHEN p.c = floor(p.c) THEN CAST(p.c AS BIGINT) END
      LEFT JOIN acc a ON a.app_user_id = p.app_user_id AND a.dry_id = b.dry_id),
o AS (SELECT *, CASE WHEN NOT has_c OR action_type IS NULL
                          OR action_type NOT IN ('activate', 'deactivate') THEN 'VALIDATION_ERROR'
                     WHEN run_known IS NULL OR ctrl_known IS NULL THEN 'NOT_FOUND'
                     WHEN ok IS NULL THEN 'FORBIDDEN'
                     WHEN operation_mode <> 'manual'
                          OR NOT coalesce(start_time <= ts AND (end_time IS NULL OR end_time > ts),
                                          false)
                          OR ctrl_dry <> run_dry THEN 'BUSINESS_RULE_VIOLATION' END AS reason
      FROM q)
SELECT request_id, ts, batch_id, control_id, action_type, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN
         CASE WHEN action_type = 'activate' THEN 'active' ELSE 'inactive' END END AS status
FROM o
"""


def control_state_history(spark: SparkSession, location: str) -> DataFrame:
    return controls.control_state_history(load_tables(spark, location))


def control_final_state(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return controls.control_final_state(t, controls.control_state_history(t))


def device_on_off_durations(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return controls.device_on_off_durations(controls.control_state_history(t), ts_lit(PERIOD_END))


def control_outbox_messages(spark: SparkSession, location: str) -> DataFrame:
    """Broker messages announcing every replayed device status change,
    appended to the outbox table."""
    from dryline.sources import sinks
    t = load_tables(spark, location)
    out = controls.control_outbox_messages(t, controls.control_state_history(t))
    sinks.append(out, "outbox", sinks.run_key(location, "control_outbox_messages"))
    return out
