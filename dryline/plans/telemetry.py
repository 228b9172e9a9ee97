"""Telemetry queries: decoding, drops and lateness, the deadband, latest values,
run attribution and climate series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException

from dryline.functions.time import ts_lit
from dryline.operators import forecast
from dryline.operators import telemetry as tm
from dryline.session import cut_lineage
from dryline.sources import sinks
from dryline.sources.tables import load_tables

# Minutes per bucket of the climate chart series.
CHART_BUCKET_MINUTES = 15
# Readings kept per sensor in the history listing.
HISTORY_READINGS = 100

_PAYLOAD_SQL = """
WITH m AS (
  SELECT seq, ts, broker, topic, string_split(topic, '/')[-1] AS feed,
         regexp_replace(try(decode(payload)), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS txt
  FROM mqtt_message),
f AS (SELECT broker, feed, min(sensor_id) AS sensor_id FROM feed_map
      WHERE sensor_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT m.*, f.sensor_id,
             CASE WHEN regexp_full_match(m.txt,
                         '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       AND isfinite(try_cast(m.txt AS DOUBLE))
                  THEN try_cast(m.txt AS DOUBLE) END AS value
      FROM m LEFT JOIN f ON f.broker = m.broker AND f.feed = m.feed)
"""


def decode_mqtt_feed(spark: SparkSession, location: str) -> DataFrame:
    return tm.decode_mqtt_feed(load_tables(spark, location))


DECODE_MQTT_FEED_SQL = _PAYLOAD_SQL + """
SELECT seq, ts, sensor_id, value, 'mqtt' AS source FROM c
WHERE sensor_id IS NOT NULL AND value IS NOT NULL
"""


def feed_drop_report(spark: SparkSession, location: str) -> DataFrame:
    return tm.feed_drop_report(load_tables(spark, location))


FEED_DROP_REPORT_SQL = _PAYLOAD_SQL + """
SELECT broker, feed,
       CASE WHEN sensor_id IS NULL THEN 'unmapped_feed' ELSE 'non_numeric' END AS reason,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM c WHERE sensor_id IS NULL OR value IS NULL GROUP BY 1, 2, 3
"""


def late_message_report(spark: SparkSession, location: str) -> DataFrame:
    return tm.late_message_report(load_tables(spark, location))


LATE_MESSAGE_REPORT_SQL = """
WITH p AS (SELECT broker, ts, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED
                  PRECEDING AND 1 PRECEDING) AS prior FROM mqtt_message),
l AS (SELECT broker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS msg_day,
             CAST(coalesce(greatest(0, floor((prior - epoch_us(ts)) / 1e6)), 0) AS BIGINT) AS late
      FROM p)
SELECT broker, msg_day, count(*) AS messages, count(*) FILTER (WHERE late > 0) AS late_messages,
       count(*) FILTER (WHERE late > 3600) AS dropped_messages, max(late) AS max_lateness_seconds
FROM l GROUP BY 1, 2
"""


def decode_api_readings(spark: SparkSession, location: str) -> DataFrame:
    return tm.decode_api_readings(load_tables(spark, location))


DECODE_API_READINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_request WHERE action = 'sensor_data'),
p AS (SELECT r.request_id, r.ts, coalesce(u.is_admin AND u.is_active, false) AS ok,
             CASE json_type(r.body, '$.sensor_id')
               WHEN 'UBIGINT' THEN CAST(json_extract(r.body, '$.sensor_id') AS DOUBLE)
               WHEN 'BIGINT' THEN CAST(json_extract(r.body, '$.sensor_id') AS DOUBLE)
               WHEN 'DOUBLE' THEN CAST(json_extract(r.body, '$.sensor_id') AS DOUBLE)
               WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(
                   trim(json_extract_string(r.body, '$.sensor_id'), ' ' || chr(9) || chr(13) || chr(10)),
                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(trim(json_extract_string(r.body, '$.sensor_id'),
                                    ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END
             END AS sid,
             CASE json_type(r.body, '$.value')
               WHEN 'UBIGINT' THEN CAST(json_extract(r.body, '$.value') AS DOUBLE)
               WHEN 'BIGINT' THEN CAST(json_extract(r.body, '$.value') AS DOUBLE)
               WHEN 'DOUBLE' THEN CAST(json_extract(r.body, '$.value') AS DOUBLE)
               WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(
                   trim(json_extract_string(r.body, '$.value'), ' ' || chr(9) || chr(13) || chr(10)),
                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(trim(json_extract_string(r.body, '$.value'),
                                    ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END
             END AS val
      FROM r LEFT JOIN app_user u ON u.app_user_id = r.app_user_id),
q AS (SELECT *, sid IS NOT NULL AND isfinite(sid) AND sid = floor(sid)
                AND val IS NOT NULL AND isfinite(val) AS fields_ok FROM p)
SELECT request_id, ts, CASE WHEN fields_ok THEN CAST(sid AS BIGINT) END AS sensor_id,
       CASE WHEN fields_ok THEN val END AS value, 'api' AS source,
       CASE WHEN NOT ok THEN 'FORBIDDEN' WHEN NOT fields_ok THEN 'VALIDATION_ERROR' END AS reason
FROM q
"""


def merged_reading_stream(spark: SparkSession, location: str) -> DataFrame:
    return tm.merged_reading_stream(load_tables(spark, location))


def deadband_filter(spark: SparkSession, location: str) -> DataFrame:
    return tm.deadband_filter(load_tables(spark, location))


def latest_sensor_values(spark: SparkSession, location: str) -> DataFrame:
    """Latest accepted value per sensor, upserted into the sensor_latest
    snapshot: per sensor the row with the later (updated_at, seq) wins."""
    t = load_tables(spark, location)
    latest = tm.latest_sensor_values(t)
    key = sinks.run_key(location, "sensor_latest")
    path = f"{sinks.output_root(spark)}/sensor_latest/snapshot={key}"
    try:
        earlier = spark.read.parquet(path).select("sensor_id", "last_value", "updated_at", "seq")
        merged = tm.merge_latest(earlier, latest)
    except AnalysisException:
        merged = latest
    # Materialise before replacing the snapshot the merge may read from.
    merged = cut_lineage(spark, merged)
    sinks.write_snapshot(merged, "sensor_latest", key)
    return merged.drop("seq")


def sensor_status(spark: SparkSession, location: str) -> DataFrame:
    return tm.sensor_status(load_tables(spark, location))


def dryer_detail(spark: SparkSession, location: str) -> DataFrame:
    return tm.dryer_detail(load_tables(spark, location))


def attach_running_batch(spark: SparkSession, location: str) -> DataFrame:
    return tm.attach_running_batch(load_tables(spark, location))


def climate_series(spark: SparkSession, location: str) -> DataFrame:
    return tm.climate_series(load_tables(spark, location))


CLIMATE_SERIES_SQL = """
SELECT l.log_id, l.created_at, l.value, s.sensor_type, l.sensor_id, s.dry_id, b.batch_id
FROM plant_log l JOIN sensor_device s ON s.sensor_id = l.sensor_id
LEFT JOIN batch_run b ON b.batch_id = l.batch_id
WHERE l.log_style = 'parameter_change' AND s.sensor_type IN ('temperature', 'humidity')
"""

_ATTRIBUTED_SQL = """
WITH cs AS (SELECT l.log_id, l.created_at, l.value, s.sensor_type, l.sensor_id, s.dry_id
            FROM plant_log l JOIN sensor_device s ON s.sensor_id = l.sensor_id
            WHERE l.log_style = 'parameter_change'
              AND s.sensor_type IN ('temperature', 'humidity')),
hit AS (SELECT cs.log_id, arg_max(b.batch_id, (b.start_time, b.batch_id)) AS run_id
        FROM cs JOIN batch_run b ON b.dry_id = cs.dry_id AND b.start_time IS NOT NULL
             AND b.start_time <= cs.created_at
             AND (b.end_time IS NULL OR cs.created_at < b.end_time)
        GROUP BY 1),
acs AS (SELECT cs.*, hit.run_id FROM cs LEFT JOIN hit USING (log_id))
"""


def attributed_climate_series(spark: SparkSession, location: str) -> DataFrame:
    return tm.attributed_climate_series(load_tables(spark, location))


ATTRIBUTED_CLIMATE_SERIES_SQL = _ATTRIBUTED_SQL + """
SELECT log_id, created_at, value, sensor_type, sensor_id, dry_id, run_id FROM acs
"""


def climate_chart_buckets(spark: SparkSession, location: str) -> DataFrame:
    return tm.climate_chart_buckets(load_tables(spark, location), CHART_BUCKET_MINUTES)


CLIMATE_CHART_BUCKETS_SQL = """
SELECT l.sensor_id, time_bucket(INTERVAL 15 MINUTE, l.created_at) AS bucket_start,
       min(s.sensor_type) AS sensor_type, min(s.dry_id) AS dry_id, count(*) AS readings,
       avg(l.value) AS avg_value, min(l.value) AS min_value, max(l.value) AS max_value
FROM plant_log l JOIN sensor_device s ON s.sensor_id = l.sensor_id
WHERE l.log_style = 'parameter_change' AND s.sensor_type IN ('temperature', 'humidity')
  AND l.value IS NOT NULL
GROUP BY 1, 2
"""


def attributed_quality_report(spark: SparkSession, location: str) -> DataFrame:
    return tm.attributed_quality_report(load_tables(spark, location))


ATTRIBUTED_QUALITY_REPORT_SQL = _ATTRIBUTED_SQL + """
, per AS (SELECT run_id, avg(value) FILTER (WHERE sensor_type = 'temperature') AS t,
                 avg(value) FILTER (WHERE sensor_type = 'humidity') AS h, count(*) AS n
          FROM acs WHERE run_id IS NOT NULL GROUP BY 1),
man AS (SELECT batch_id, count(*) AS m FROM plant_log
        WHERE log_style = 'device_action' AND starts_with(message, 'Manual action') GROUP BY 1)
SELECT b.batch_id, b.dry_id, per.t AS avg_temperature, per.h AS avg_humidity,
       coalesce(per.n, 0) AS readings, coalesce(man.m, 0) AS manual_actions
FROM batch_run b LEFT JOIN per ON per.run_id = b.batch_id
LEFT JOIN man ON man.batch_id = b.batch_id
"""


def climate_stability(spark: SparkSession, location: str) -> DataFrame:
    return tm.climate_stability(load_tables(spark, location))


CLIMATE_STABILITY_SQL = _ATTRIBUTED_SQL + """
SELECT run_id, sensor_type, count(*) AS readings, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM acs WHERE run_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
"""


def sensor_history(spark: SparkSession, location: str) -> DataFrame:
    return tm.sensor_history(load_tables(spark, location), HISTORY_READINGS)


SENSOR_HISTORY_SQL = """
SELECT * FROM (
  SELECT sensor_id, log_id, created_at, value,
         CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY created_at DESC, log_id DESC)
              AS INTEGER) AS recency_rank
  FROM plant_log WHERE log_style = 'parameter_change' AND sensor_id IS NOT NULL)
WHERE recency_rank <= 100
"""



def sensor_silence_report(spark: SparkSession, location: str, start: str = "2026-03-02 00:00:00",
                          end: str = "2026-03-30 00:00:00") -> DataFrame:
    return tm.sensor_silence_report(load_tables(spark, location), ts_lit(start), ts_lit(end))


def phase_climate_deviation(spark: SparkSession, location: str) -> DataFrame:
    return tm.phase_climate_deviation(load_tables(spark, location))


def climate_forecast(spark: SparkSession, location: str, first: str = "2026-03-23",
                     last: str = "2026-03-29") -> DataFrame:
    days = [(dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days for day in (first, last)]
    end = dt.date.fromisoformat(last) + dt.timedelta(days=1)
    return forecast.climate_forecast(load_tables(spark, location), ts_lit(f"{first} 00:00:00"),
                                     ts_lit(f"{end} 00:00:00"), *days)
