"""IoT sensor jobs: readings and CSV text messages from sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.times import hour_start
from feedwork.operators import dedup, ingest, reports, routing, running, windows
from feedwork.operators.joins import asof_join, lookup_join, window_join
from feedwork.session import run_database
from feedwork.sources import warehouse
from feedwork.sources.landed import load
from feedwork.sources.staging import stage

CHANNELS = list(ingest.SENSOR_CHANNELS)


def sensor_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good readings, one per message (rows landed twice are read once)."""
    return ingest.sensors(load(spark, base_dir, "sensor_feed"))


def message_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good CSV sensor messages."""
    return ingest.ingest_csv_messages(load(spark, base_dir, "sensor_messages"), "drop")


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "sensor_sites")


def sensor_ingest(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Typed readings: time, sensor id and twelve integer channels.

    All messages are stored as ``<database>.readings``, and those that fail the schema
    as ``<database>.readings_quarantine``; without a ``database`` the run makes one of its own.
    """
    parsed = ingest.parse_sensors(load(spark, base_dir, "sensor_feed"))
    stored = warehouse.land_checked(parsed, f"{database or run_database(spark, 'sensors')[0]}.readings")
    return stored.where("status = 'ok'").dropDuplicates(["msg_offset"]).select(
        "msg_offset", "sensor_ts", "sensor_id", *CHANNELS)


def sensor_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final number of distinct messages per sensor id."""
    return reports.count_per(sensor_rows(spark, base_dir), ["sensor_id"], "msg_no")


def sensor_threshold_filter(spark: SparkSession, base_dir: str, channel: str = "sensor_0",
                            threshold: int = 50) -> DataFrame:
    """Readings whose channel is at or above the threshold."""
    out = routing.sensor_threshold(sensor_rows(spark, base_dir), channel, threshold)
    return out.select("msg_offset", "sensor_ts", "sensor_id", channel)


def sensor_range_split(spark: SparkSession, base_dir: str, ranges=routing.SPLITTER_RANGES) -> DataFrame:
    """Readings routed to branches by sensor id range, all branches from one read."""
    out = routing.split_sensors(sensor_rows(spark, base_dir), ranges)
    return out.select("msg_offset", "branch", "sensor_id", "sensor_0")


def sensor_geo_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with their site's city and coordinates; channels 0 and 1 named pressure and torsion."""
    lookup = sites(spark, base_dir).select("site_id", "city", "lat", "lon")
    out = lookup_join(sensor_rows(spark, base_dir), lookup, ["sensor_id"], ["site_id"])
    return out.select("msg_offset", "sensor_ts", "sensor_id", F.col("sensor_0").alias("pressure"),
                      F.col("sensor_1").alias("torsion"), "city", "lat", "lon")


def sensor_running_count_sum(spark: SparkSession, base_dir: str, value: str = "sensor_0") -> DataFrame:
    """Per sensor, running count and sum of a channel at each reading, in arrival order."""
    iot = stage(sensor_rows(spark, base_dir).select("msg_offset", "arrival_ts", "sensor_id", value), "running_input")
    out = running.running_totals(iot, ["sensor_id"], ["arrival_ts", "msg_offset"],
                                 running.second_bucket("arrival_ts"), value=value)
    return out.select("msg_offset", "sensor_id", F.col("run_count").cast("bigint").alias("run_count"),
                      F.col("run_sum").cast("bigint").alias("run_sum"))


def sensor_pair_average(spark: SparkSession, base_dir: str, n: int = 2, value: str = "sensor_0") -> DataFrame:
    """Per sensor, the integer average of each consecutive group of ``n`` readings (arrival order)."""
    rows = stage(sensor_rows(spark, base_dir).select("msg_offset", "arrival_ts", "sensor_id", value), "pair_input")
    iot = running.sequence_index(rows, ["sensor_id"], ["arrival_ts", "msg_offset"], running.second_bucket("arrival_ts"))
    groups = running.group_every(iot, ["sensor_id"], "idx", n, value, "msg_offset")
    return (groups.where(F.col("_n") == n)
            .select("sensor_id", F.col("group_no").cast("bigint").alias("group_no"),
                    F.floor(F.col("_sum") / n).cast("bigint").alias("avg_value"),
                    F.col("last_msg_offset").alias("last_offset")))


def sensor_rescale(spark: SparkSession, base_dir: str, channel: str = "sensor_0", factor: float = 1000) -> DataFrame:
    """A channel multiplied by a factor and rounded half up."""
    out = routing.rescale_reading(sensor_rows(spark, base_dir), channel, factor)
    return out.select("msg_offset", "sensor_id", "sensor_ts", "scaled")


def sensor_zscore_anomalies(spark: SparkSession, base_dir: str, lookback: int = 60, min_history: int = 10,
                            limit: float = 3.0, chunk: int = 100_000) -> DataFrame:
    """Readings whose sensor_0 departs more than three sample deviations from the previous 60."""
    rows = stage(sensor_rows(spark, base_dir).select("msg_offset", "sensor_ts", "sensor_id", "sensor_0"), "zscore_input")
    iot = stage(running.sequence_index(rows, ["sensor_id"], ["sensor_ts", "msg_offset"],
                                       running.second_bucket("sensor_ts")), "zscore_indexed")
    stats = running.rolling_previous(iot, ["sensor_id"], "idx", "sensor_0", lookback,
                                     {"mean": F.avg, "std": F.stddev_samp, "_hist": F.count}, chunk)
    z = (F.col("sensor_0") - F.col("mean")) / F.col("std")
    return (stats.where((F.col("_hist") >= min_history) & (F.col("std") > 0)
                        & (F.abs(F.col("sensor_0") - F.col("mean")) > limit * F.col("std")))
            .select("msg_offset", "sensor_id", "sensor_ts", "sensor_0", "mean", "std", z.alias("z")))


def sensor_silence_gaps(spark: SparkSession, base_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Periods longer than ``gap`` in which a sensor sent nothing."""
    return windows.silence_gaps(sensor_rows(spark, base_dir), "sensor_id", "sensor_ts", gap).select(
        "sensor_id", "gap_start", "gap_end", "gap_seconds")


def latest_readings(iot: DataFrame) -> DataFrame:
    """Each sensor's newest reading: greatest sensor_ts, ties to the greatest offset."""
    cols = ["sensor_ts", "msg_offset", *CHANNELS]
    latest = F.max_by(F.struct(*cols), F.struct("sensor_ts", "msg_offset"))
    return iot.groupBy("sensor_id").agg(latest.alias("_l")).select("sensor_id", *[F.col(f"_l.{c}").alias(c) for c in cols])


def sensor_channel_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of sensor_0 per sensor and hour, with exact counts."""
    iot = sensor_rows(spark, base_dir).withColumn("hour_start", hour_start(F.col("sensor_ts"))).withColumn(
        "_v", F.col("sensor_0").cast("double"))
    return reports.approx_quantiles(iot, ["sensor_id", "hour_start"], "_v", {"p50": 0.5, "p95": 0.95}, accuracy)


def sensor_message_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV sensor messages split into time, sensor id, uuid and message."""
    return message_rows(spark, base_dir).select("msg_offset", "unixtsd", "sensor_id", "uuid", "message")


def sensor_message_uuid_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message once per uuid (case-insensitive), the first in arrival order, with its copies."""
    msgs = message_rows(spark, base_dir).select(
        F.lower("uuid").alias("uuid"), "msg_offset", "arrival_ts", "sensor_id", "unixtsd", "message")
    return dedup.first_copies(msgs, ["uuid"]).select("uuid", "msg_offset", "sensor_id", "unixtsd", "message", "copies")


def sensor_message_window_join(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Readings paired with messages of the same sensor in the same 10-second window."""
    iot = sensor_rows(spark, base_dir).select("msg_offset", "sensor_ts", "sensor_id", "sensor_0")
    msgs = message_rows(spark, base_dir).select("msg_offset", "msg_ts", "unixtsd", "sensor_id", "uuid", "message")
    pairs = window_join(iot, msgs, ["sensor_id"], ["sensor_id"], "sensor_ts", "msg_ts", size, "iot", "csv")
    return pairs.select(F.col("iot.msg_offset").alias("iot_offset"), F.col("csv.msg_offset").alias("msg_offset"),
                        "window_start", "sensor_id", F.col("iot.sensor_ts").alias("sensor_ts"),
                        F.col("csv.unixtsd").alias("unixtsd"), F.col("csv.uuid").alias("uuid"),
                        F.col("csv.message").alias("message"), F.col("iot.sensor_0").alias("sensor_0"))


def message_location_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor messages with their site's location (trimmed city)."""
    lookup = sites(spark, base_dir).select("site_id", F.trim(F.col("city")).alias("location"))
    out = lookup_join(message_rows(spark, base_dir), lookup, ["sensor_id"], ["site_id"])
    return out.select("msg_offset", F.lit("ok").alias("type"), F.lit("message enrichment").alias("subtype"),
                      F.col("unixtsd").alias("sensor_ts"), "uuid", "sensor_id", "message", "location")


def message_location_text(df: DataFrame, as_json: bool = True) -> DataFrame:
    """Enriched messages as JSON objects or CSV lines, as chosen."""
    fields = ["type", "subtype", "sensor_ts", "uuid", "sensor_id", "message", "location"]
    from feedwork.operators.exports import export_csv, export_flat_json
    text = export_flat_json(df, fields) if as_json else export_csv(df, fields)
    return df.select("msg_offset", text.alias("text"))


def sensor_outage_report(spark: SparkSession, base_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Each period without readings, with the sensor's last text message before it and those sent during it.

    Messages during an outage mean that the sensor was alive and only its readings
    were missing. Outages of a sensor don't overlap, so a message belongs to the
    last one that began before it, or to none.
    """
    gaps = stage(sensor_silence_gaps(spark, base_dir, gap).drop("gap_seconds"), "outages")
    sent = stage(sensor_message_uuid_dedup(spark, base_dir).select(
        "sensor_id", "msg_offset", "unixtsd", "message", F.timestamp_millis("unixtsd").alias("sent_ts"),
        F.timestamp_millis(F.col("unixtsd") - 1).alias("before_ts")), "outage_messages")
    during = asof_join(sent.select("sensor_id", "sent_ts", "before_ts"), gaps, ["sensor_id"], ["sensor_id"], "before_ts",
                       "gap_start", ["gap_start", "gap_end"], "gap_start", value_name="gap").where("sent_ts < gap.gap_end")
    counts = during.groupBy("sensor_id", F.col("gap.gap_start").alias("gap_start")).agg(F.count("*").alias("messages_during"))
    told = asof_join(gaps, sent, ["sensor_id"], ["sensor_id"], "gap_start", "sent_ts", ["unixtsd", "message"], "msg_offset",
                     value_name="last")
    cities = sites(spark, base_dir).select("site_id", "city")
    return lookup_join(told.join(counts, ["sensor_id", "gap_start"], "left"), cities, ["sensor_id"], ["site_id"], "left").select(
        "sensor_id", "gap_start", "gap_end", "city", F.col("last.unixtsd").alias("last_unixtsd"),
        F.col("last.message").alias("last_message"), F.coalesce("messages_during", F.lit(0)).alias("messages_during"))
