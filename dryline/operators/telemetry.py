"""Telemetry: decoding broker messages and API posts, the deadband, latest
values, run attribution of readings and the climate series built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryline.functions import json as J
from dryline.functions.numeric import decimal_text_to_double
from dryline.functions.time import MICROS_PER_DAY, floor_seconds_between, floor_to, micros
from dryline.operators import deadband as db
from dryline.operators.ordered import DEFAULT_BLOCK_ROWS, position_in_time, prior_max
from dryline.operators.phases import current_phase, recipe_timelines
from dryline.session import written
from dryline.sources.tables import Tables

# Readings are attributed to runs through hourly buckets of run time, so the
# join key is (dryer, hour) rather than the dryer alone.
RUN_BUCKET_SECONDS = 3600


def sensor_feeds(t: Tables) -> DataFrame:
    """(broker, feed) -> sensor_id for sensor feeds; the smallest sensor wins a
    feed configured twice."""
    return (t.feed_map.where(F.col("sensor_id").isNotNull())
            .groupBy("broker", "feed").agg(F.min("sensor_id").alias("sensor_id")))


def classify_messages(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every message with its feed, mapped sensor (or NULL) and parsed value (or NULL)."""
    text = F.col("payload").cast("string")
    return (messages.select("seq", "ts", "broker", "topic", "payload")
            .withColumn("feed", F.substring_index("topic", "/", -1))
            .join(feeds, ["broker", "feed"], "left")
            .withColumn("value", decimal_text_to_double(text)))


def mapped_messages(t: Tables, messages: DataFrame | None = None, sensors: DataFrame | None = None) -> DataFrame:
    """Messages on feeds mapped to a sensor (to one of ``sensors``, if given), as readings whose
    value is NULL unless the payload is numeric.

    A filter on ``value`` makes Spark parse every payload twice. Jobs that write the
    readings first therefore start from here and filter what they wrote.
    """
    feeds = sensor_feeds(t)
    if sensors is not None:
        feeds = feeds.join(sensors, "sensor_id", "left_semi")
    m = classify_messages(messages if messages is not None else t.mqtt_message, feeds)
    return (m.where(F.col("sensor_id").isNotNull())
            .select("seq", "ts", "sensor_id", "value", F.lit("mqtt").alias("source")))


def decode_mqtt_feed(t: Tables, messages: DataFrame | None = None) -> DataFrame:
    """Numeric payloads on feeds mapped to a sensor, as readings."""
    return mapped_messages(t, messages).where(F.col("value").isNotNull())


def feed_drop_report(t: Tables) -> DataFrame:
    """Messages that give no reading, by broker, feed and reason."""
    m = classify_messages(t.mqtt_message, sensor_feeds(t))
    reason = F.when(F.col("sensor_id").isNull(), F.lit("unmapped_feed")).otherwise(
        F.lit("non_numeric"))
    return (m.where(F.col("sensor_id").isNull() | F.col("value").isNull())
            .groupBy("broker", "feed", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def message_lateness(messages: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``lateness`` (whole seconds): how far each message's ts lies behind
    the largest ts of all messages landed before it (by seq); 0 if not behind."""
    m = prior_max(messages.withColumn("_us", micros("ts")), "seq", "_us", "_prior_us",
                  block_rows)
    late = F.greatest(F.lit(0).cast("bigint"),
                      F.floor((F.col("_prior_us") - F.col("_us")) / F.lit(1_000_000)))
    return m.withColumn("lateness", F.coalesce(late, F.lit(0)).cast("bigint")) \
        .drop("_us", "_prior_us")


def late_message_report(t: Tables, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per broker and UTC day: messages, late ones, those over an hour late, worst lateness."""
    from dryline.functions.time import utc_date
    m = message_lateness(t.mqtt_message.select("seq", "ts", "broker"), block_rows)
    late = F.col("lateness")
    return (m.groupBy("broker", utc_date("ts").alias("msg_day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.when(late > 0, 1).otherwise(0)).cast("bigint").alias("late_messages"),
                 F.sum(F.when(late > 3600, 1).otherwise(0)).cast("bigint")
                 .alias("dropped_messages"),
                 F.max(late).alias("max_lateness_seconds")))


def drop_late(messages: DataFrame, max_late_seconds: int = 3600,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Messages whose ts is at most ``max_late_seconds`` behind every earlier-landed one."""
    m = prior_max(messages.withColumn("_us", micros("ts")), "seq", "_us", "_prior_us",
                  block_rows)
    ok = F.col("_prior_us").isNull() | (
        F.col("_us") >= F.col("_prior_us") - F.lit(max_late_seconds * 1_000_000))
    return m.where(ok).drop("_us", "_prior_us")


def decode_api_readings(t: Tables) -> DataFrame:
    """Readings posted through the API: admin callers only, numeric fields only."""
    req = (t.requests("sensor_data").withColumn("_v", J.parse_body())
           .join(t.app_user.select(F.col("app_user_id"),
                                   (F.col("is_admin") & F.col("is_active")).alias("_ok")),
                 "app_user_id", "left"))
    sid = J.json_numeric("_v", "sensor_id")
    val = J.json_numeric("_v", "value")
    whole = sid.isNotNull() & (sid == F.floor(sid)) & (F.abs(sid) < F.lit(9.0e18))
    fields_ok = whole & val.isNotNull()
    reason = (F.when(~F.coalesce(F.col("_ok"), F.lit(False)), F.lit("FORBIDDEN"))
              .when(~fields_ok, F.lit("VALIDATION_ERROR")))
    return req.select("request_id", "ts",
                      F.when(fields_ok, sid.cast("bigint")).alias("sensor_id"),
                      F.when(fields_ok, val).alias("value"),
                      F.lit("api").alias("source"), reason.alias("reason"))


def merged_reading_stream(t: Tables) -> DataFrame:
    """Broker and API readings as one stream in (ts, source, origin) order."""
    mqtt = mapped_messages(t).select("source", F.col("seq").alias("origin_id"), "ts",
                                     "sensor_id", "value")
    api = (decode_api_readings(t).where(F.col("reason").isNull())
           .select("source", F.col("request_id").alias("origin_id"), "ts", "sensor_id", "value"))
    # The numbering reads its rows twice; they are decoded once.
    readings = written(mqtt.unionByName(api)).where(F.col("value").isNotNull())
    return position_in_time(readings, ["ts", "source", "origin_id"], "stream_position")


def deadband_filter(t: Tables, readings: DataFrame | None = None, keep: tuple[str, ...] = (),
                    accepted_only: bool = False) -> DataFrame:
    """Deadband decision for every decoded broker reading; ``keep`` names further columns to return.
    ``accepted_only`` leaves out the readings that do not update their sensor."""
    r = readings if readings is not None else mapped_messages(t)
    return db.deadband(r, t.sensor_device.select("sensor_id", "threshold"), keep=keep,
                       accepted_only=accepted_only)


def latest_values(accepted: DataFrame) -> DataFrame:
    """Per sensor, the value and time of its last accepted reading in (ts, seq) order.

    ``max_by`` over a struct is a plain hash aggregation with partial
    aggregation, so a hot sensor is reduced map-side before the shuffle.
    """
    last = F.max_by(F.struct("value", "ts", "seq"), F.struct("ts", "seq"))
    return (accepted.groupBy("sensor_id").agg(last.alias("_l"))
            .select("sensor_id", F.col("_l.value").alias("last_value"),
                    F.col("_l.ts").alias("updated_at"), F.col("_l.seq").alias("seq")))


def merge_latest(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: per sensor keep the row with the later (updated_at, seq)."""
    both = old.select("sensor_id", "last_value", "updated_at", "seq").unionByName(
        new.select("sensor_id", "last_value", "updated_at", "seq"))
    last = F.max_by(F.struct("last_value", "updated_at", "seq"), F.struct("updated_at", "seq"))
    return (both.groupBy("sensor_id").agg(last.alias("_l"))
            .select("sensor_id", "_l.last_value", "_l.updated_at", "_l.seq"))


def latest_sensor_values(t: Tables) -> DataFrame:
    return latest_values(deadband_filter(t, accepted_only=True))


def sensor_status(t: Tables, latest: DataFrame | None = None) -> DataFrame:
    """Every sensor with its latest accepted value and time (NULL if never read)."""
    lv = latest if latest is not None else latest_sensor_values(t)
    return (t.sensor_device.select("sensor_id", "sensor_type", "threshold", "dry_id")
            .join(lv.select("sensor_id", "last_value", "updated_at"), "sensor_id", "left"))


def dryer_detail(t: Tables) -> DataFrame:
    """Each dryer with its sensors (latest values included) and devices as arrays."""
    sensors = (sensor_status(t).groupBy("dry_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "sensor_id", "sensor_type", "threshold", "last_value", "updated_at")))
                   .alias("sensors")))
    controls = (t.control_device.groupBy("dry_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "control_id", "control_name", "control_type", "status"))).alias("controls")))
    return (t.dryer.select("dry_id", "dry_name", "status", "area_id")
            .join(sensors, "dry_id", "left").join(controls, "dry_id", "left")
            .select("dry_id", "dry_name", "status", "area_id",
                    F.coalesce("sensors", F.array()).alias("sensors"),
                    F.coalesce("controls", F.array()).alias("controls")))


def run_buckets(runs: DataFrame) -> DataFrame:
    """Running intervals of runs cut into hourly buckets: one row per (run, bucket).

    A run without an end time is open up to its ``_horizon`` column, the
    latest time any event to be attributed carries.
    """
    w = RUN_BUCKET_SECONDS * 1_000_000
    start_us = micros("start_time")
    end_us = F.coalesce(micros("end_time"), micros("_horizon") + F.lit(1))
    first = F.floor(start_us / F.lit(w)).cast("bigint")
    last = F.floor((end_us - F.lit(1)) / F.lit(w)).cast("bigint")
    return (runs.where(F.col("start_time").isNotNull())
            .withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last)))))


def running_pieces(runs: DataFrame) -> DataFrame:
    """Hourly pieces of time without overlaps, each with the run that counts in it.

    Within each (dryer, hour) the starts and ends of runs cut time into pieces. Of the runs that
    cover a piece, the latest start counts, then the largest batch_id. Columns: ``_rdry``, ``_rb``,
    ``_from``, ``_to`` (NULL: open) and ``_run``.
    """
    row = F.struct("start_time", "batch_id", "end_time", "recipe_id", "threshold_enabled")
    hours = (run_buckets(runs).groupBy(F.col("dry_id").alias("_rdry"), F.col("_bucket").alias("_rb"))
             .agg(F.collect_list(row).alias("_runs")))
    cuts = F.array_sort(F.array_distinct(F.array_compact(F.concat("_runs.start_time", "_runs.end_time"))))
    pieces = F.transform(F.col("_cuts"), lambda at, i: F.struct(
        at.alias("from"), F.try_element_at("_cuts", i + 2).alias("to"),
        F.array_max(F.filter("_runs", lambda r: (r["start_time"] <= at)
                             & (r["end_time"].isNull() | (at < r["end_time"])))).alias("run")))
    return (hours.withColumn("_cuts", cuts).select("_rdry", "_rb", F.explode(pieces).alias("p"))
            .where(F.col("p.run").isNotNull())
            .select("_rdry", "_rb", F.col("p.from").alias("_from"), F.col("p.to").alias("_to"),
                    F.col("p.run").alias("_run")))


def attach_runs(events: DataFrame, runs: DataFrame, ts_col: str, dry_col: str) -> DataFrame:
    """Give each event the run covering it on its dryer: start_time <= ts and
    (end_time NULL or ts < end_time); the latest start, then the largest
    batch_id, when several cover it. Adds ``run`` (a struct, NULL if none).

    Events meet the runs' pieces on (dryer, hour), so a hot dryer's events spread over many
    keys. Pieces do not overlap: an event matches one at most, and nothing is grouped afterwards.
    """
    horizon = events.agg(F.max(ts_col).alias("_horizon"))
    pieces = running_pieces(runs.crossJoin(horizon))
    hour = F.floor(micros(ts_col) / F.lit(RUN_BUCKET_SECONDS * 1_000_000)).cast("bigint")
    ts = F.col(ts_col)
    covers = ((F.col("_edry") == F.col("_rdry")) & (F.col("_hour") == F.col("_rb"))
              & (F.col("_from") <= ts) & (F.col("_to").isNull() | (ts < F.col("_to"))))
    return (events.withColumn("_hour", hour).withColumn("_edry", F.col(dry_col))
            .join(pieces, covers, "left")
            .select(*events.columns, F.col("_run").alias("run")))


def attach_running_batch(t: Tables, accepted: DataFrame | None = None) -> DataFrame:
    """Each accepted broker reading with the run going on its sensor's dryer."""
    acc = accepted if accepted is not None else deadband_filter(t, accepted_only=True)
    r = (acc.select("seq", "sensor_id", "ts", "value")
         .join(t.sensor_device.select("sensor_id", "dry_id"), "sensor_id", "left"))
    out = attach_runs(r, t.batch_run, "ts", "dry_id")
    return out.select("seq", "sensor_id", "dry_id", "ts", "value",
                      F.col("run.batch_id").alias("batch_id"),
                      F.col("run.recipe_id").alias("recipe_id"),
                      F.col("run.threshold_enabled").alias("threshold_enabled"),
                      F.col("run.start_time").alias("start_time"))


def climate_series(t: Tables) -> DataFrame:
    """Logged temperature and humidity readings with their sensor's dryer; the
    row's run only if it names a known run (readings are logged without one)."""
    sensors = (t.sensor_device.where(F.col("sensor_type").isin("temperature", "humidity"))
               .select("sensor_id", "sensor_type", "dry_id"))
    known = t.batch_run.select(F.col("batch_id").alias("_known_batch"))
    return (t.plant_log.where(F.col("log_style") == "parameter_change")
            .select("log_id", "created_at", "value", "sensor_id", "batch_id")
            .join(sensors, "sensor_id")
            .join(known, F.col("batch_id") == F.col("_known_batch"), "left")
            .select("log_id", "created_at", "value", "sensor_type", "sensor_id", "dry_id",
                    F.col("_known_batch").alias("batch_id")))


def attributed_climate_series(t: Tables) -> DataFrame:
    """Climate series rows tagged with the run going on at their time on the sensor's dryer."""
    cs = climate_series(t).drop("batch_id").withColumn("_eid", F.col("log_id"))
    out = attach_runs(cs, t.batch_run, "created_at", "dry_id")
    return out.select("log_id", "created_at", "value", "sensor_type", "sensor_id", "dry_id",
                      F.col("run.batch_id").alias("run_id"))


def climate_chart_buckets(t: Tables, minutes: int = 15) -> DataFrame:
    """Climate readings averaged per sensor into buckets of ``minutes``."""
    cs = climate_series(t).where(F.col("value").isNotNull())
    return (cs.groupBy("sensor_id", floor_to("created_at", minutes * 60).alias("bucket_start"))
            .agg(F.first("sensor_type").alias("sensor_type"), F.first("dry_id").alias("dry_id"),
                 F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def attributed_quality_report(t: Tables) -> DataFrame:
    """Per run: climate averages over readings attributed to it by time, and manual actions."""
    acs = attributed_climate_series(t).where(F.col("run_id").isNotNull())
    typ = F.col("sensor_type")
    per_run = (acs.groupBy(F.col("run_id").alias("batch_id"))
               .agg(F.avg(F.when(typ == "temperature", F.col("value"))).alias("avg_temperature"),
                    F.avg(F.when(typ == "humidity", F.col("value"))).alias("avg_humidity"),
                    F.count(F.lit(1)).alias("readings")))
    manual = (t.plant_log.where((F.col("log_style") == "device_action")
                                & F.col("message").startswith("Manual action")
                                & F.col("batch_id").isNotNull())
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("manual_actions")))
    zero = F.lit(0).cast("bigint")
    return (t.batch_run.select("batch_id", "dry_id")
            .join(per_run, "batch_id", "left").join(manual, "batch_id", "left")
            .select("batch_id", "dry_id", "avg_temperature", "avg_humidity",
                    F.coalesce("readings", zero).alias("readings"),
                    F.coalesce("manual_actions", zero).alias("manual_actions")))


def climate_stability(t: Tables) -> DataFrame:
    """Spread of each run's attributed temperature and humidity readings."""
    acs = attributed_climate_series(t).where(F.col("run_id").isNotNull()
                                             & F.col("value").isNotNull())
    return (acs.groupBy("run_id", "sensor_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"),
                 F.stddev_samp("value").alias("stddev_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def sensor_history(t: Tables, newest: int = 100) -> DataFrame:
    """The newest ``newest`` logged readings of every sensor, ranked 1 = newest.

    The rank filter becomes a per-sensor group limit applied before the
    shuffle, so a busy sensor ships at most ``newest`` rows per map task.
    """
    order = Window.partitionBy("sensor_id").orderBy(F.col("created_at").desc(),
                                                    F.col("log_id").desc())
    return (t.plant_log.where((F.col("log_style") == "parameter_change")
                              & F.col("sensor_id").isNotNull())
            .select("sensor_id", "log_id", "created_at", "value")
            .withColumn("recency_rank", F.row_number().over(order))
            .where(F.col("recency_rank") <= newest))


def sensor_silence_report(t: Tables, start: Column, end: Column) -> DataFrame:
    """Readings, last reading and longest silence of every sensor between ``start`` and ``end``.

    Silences are measured within each sensor's days, then between its days, so a busy
    sensor is spread over as many tasks as it has days.
    """
    ts, begin, stop = F.col("_ts"), micros(start), micros(end)
    day = F.floor(ts / F.lit(MICROS_PER_DAY)).alias("_day")
    readings = (decode_mqtt_feed(t).select("sensor_id", micros("ts").alias("_ts"))
                .where((ts >= begin) & (ts < stop)).select("sensor_id", "_ts", day))

    def silence(since: Column, until: Column) -> Column:
        # The largest struct is the longest silence, the earliest of equals.
        return F.struct((until - since).alias("length"), (-since).alias("start"))

    within = Window.partitionBy("sensor_id", "_day").orderBy("_ts")
    before = F.lag("_ts").over(within)
    days = (readings.withColumn("_gap", F.when(before.isNotNull(), silence(before, ts)))
            .groupBy("sensor_id", "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_ts").alias("_first"), F.max("_ts").alias("_last"),
                 F.max("_gap").alias("_gap")))
    earlier = F.lag("_last").over(Window.partitionBy("sensor_id").orderBy("_day"))
    sensors = (days.withColumn("_night", silence(F.coalesce(earlier, begin), F.col("_first")))
               .groupBy("sensor_id")
               .agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last"),
                    F.max(F.greatest("_gap", "_night")).alias("_gap")))
    longest = F.greatest(F.col("_gap"), silence(F.coalesce("_last", begin), stop))
    return (t.sensor_device.select("sensor_id", "dry_id", "sensor_type").join(sensors, "sensor_id", "left")
            .withColumn("_longest", longest)
            .select("sensor_id", "dry_id", "sensor_type",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("readings"),
                    F.timestamp_micros("_last").alias("last_reading_at"),
                    (F.col("_longest.length") / 1e6).alias("longest_silence_seconds"),
                    F.timestamp_micros(-F.col("_longest.start")).alias("silence_start")))


def phase_climate_deviation(t: Tables) -> DataFrame:
    """How far each run's readings strayed from the set-points of the phase it was in."""
    readings = (attributed_climate_series(t).where(F.col("run_id").isNotNull() & F.col("value").isNotNull())
                .select("run_id", "created_at", "sensor_type", "value"))
    runs = t.batch_run.select(F.col("batch_id").alias("run_id"), "recipe_id", "start_time", "elapsed_seconds")
    elapsed = F.col("elapsed_seconds").cast("bigint") + floor_seconds_between("start_time", "created_at")
    phase = F.col("_phase")
    wanted = F.when(F.col("sensor_type") == "temperature", phase["temperature"]).otherwise(phase["humidity"])
    off = F.col("value") - F.col("set_point")
    return (readings.join(runs, "run_id").join(recipe_timelines(t), "recipe_id")
            .withColumn("_phase", current_phase(F.col("timeline"), elapsed))
            .withColumn("set_point", wanted).where(F.col("set_point").isNotNull())
            .groupBy("run_id", phase["phase_id"].alias("phase_id"), "sensor_type")
            .agg(F.max("set_point").alias("set_point"), F.count(F.lit(1)).alias("readings"),
                 F.avg("value").alias("mean_value"), F.avg(off).alias("mean_deviation"),
                 F.avg(F.abs(off)).alias("mean_abs_deviation"), F.max(F.abs(off)).alias("max_abs_deviation")))
