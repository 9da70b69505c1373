"""Restartable streaming jobs.

Each job reads a topic (Kafka or landed files), applies the same operators as
the batch jobs, and writes with a checkpoint, so a stopped job resumes where it
left off. Sinks that must hold each row once are file sinks or keyed tables
written per micro-batch (:mod:`feedwork.streaming.keyed`); topic sinks are at
least once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwork.operators import exports, ingest, windows
from feedwork.operators.text import nfc_trimmed
from feedwork.streaming import keyed
from feedwork.streaming.topics import RELAY_ENVELOPE, read_topic


def _run(query, timeout_s: int | None = None) -> None:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_both(batch: DataFrame, text: Column, table: str, topic: str, batch_id: int) -> None:
    """Write a micro-batch to a table and as ``text`` to a topic folder; its stateful plan runs once."""
    batch = batch.persist()
    try:
        keyed.write_batch(batch, table, batch_id)
        keyed.write_batch(batch.select(text.alias("value")), topic, batch_id, fmt="text")
    finally:
        batch.unpersist()


# --------------------------------------------------------------------------- relay

RELAY_RESULT = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("type", T.StringType()),
    T.StructField("msg_id", T.LongType()), T.StructField("current_time", T.StringType()),
    T.StructField("json", T.StringType()),
])


def run_relay(raw: DataFrame, out_dir: str, checkpoint: str, type_label: str = "TEST - Exactly Once",
              trigger: dict | None = None):
    """Relay committed, parseable messages as JSON rows to a file sink (exactly once)."""
    from feedwork.plans.relay import relay_messages
    rows = relay_messages(ingest.committed(raw), type_label)
    return (rows.writeStream.format("json").option("path", out_dir).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def read_relay(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(RELAY_RESULT).json(out_dir)


# --------------------------------------------------------------------------- sensor count archive

def archive_stream(lines: DataFrame, out_dir: str, checkpoint: str, interval: str = "5 minutes",
                   max_records: int = 1000, prefix: str = "archive",
                   output_mode: str = "append", trigger: dict | None = None):
    """Archive a stream's ``value`` text as UTF-8 line files, rolled by trigger interval and line count.

    Every trigger (``interval``) writes its lines to its own folder, in files of at most
    ``max_records`` lines whose names start with ``prefix`` and the batch's number. A
    repeated batch replaces its files, so no line is read twice.
    """
    def archive(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch.select("value"), out_dir, batch_id, fmt="text", options={
            "maxRecordsPerFile": str(max_records), "encoding": "UTF-8", "mapreduce.output.basename": f"{prefix}-{batch_id:08d}"})

    return (lines.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(archive).trigger(**(trigger or {"processingTime": interval})).start())


def run_sensor_count_archive(raw: DataFrame, out_dir: str, checkpoint: str, interval: str = "5 minutes",
                             max_records: int = 1000, prefix: str = "sensor-counts",
                             type_label: str = "result_sensor_event_counts", dedupe_horizon: str = "1 hour",
                             trigger: dict | None = None):
    """Archive running per-sensor message counts as UTF-8 JSON lines (see :func:`archive_stream`).

    Rows landed twice are read once (de-duplicated within ``dedupe_horizon`` of
    arrival time); each trigger archives the counts it updated.
    """
    readings = ingest.sensors(raw.withWatermark("arrival_ts", dedupe_horizon))
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("msg_no"))
    text = exports.export_results(counts, type_label, ["sensor_id", "msg_no"])
    return archive_stream(counts.select(text.alias("value")), out_dir, checkpoint, interval, max_records, prefix,
                          output_mode="update", trigger=trigger)


def read_sensor_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Archived lines resolved to the newest count per sensor."""
    lines = keyed.read_inserted(spark, out_dir, "value string", "text")
    parsed = lines.select(F.from_json("value", "sensor_id int, msg_no bigint").alias("j")).select("j.*")
    return parsed.groupBy("sensor_id").agg(F.max("msg_no").alias("msg_no"))


# --------------------------------------------------------------------------- keyed tables

def run_upsert(rows: DataFrame, table: str, checkpoint: str, keys: list[str], order: list[str],
               trigger: dict | None = None):
    """Upsert a stream of rows into a keyed table (greatest ``order`` wins per key)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert_latest(batch, batch_id, table, keys, order)

    return (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
            .trigger(**(trigger or {"availableNow": True})).start())


def relay_source(spark: SparkSession, folder: str, file_name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return read_topic(spark, folder, schema=RELAY_ENVELOPE, file_name=file_name,
                      max_files_per_trigger=max_files_per_trigger)


# --------------------------------------------------------------------------- payment-rate fan-out

def run_fan_out(trx_raw: DataFrame, fx_raw: DataFrame, out_dir: str, checkpoint: str, size: str = "2 seconds",
                lateness: str = "1 hour", trigger: dict | None = None):
    """Join the payment and rate streams per window and publish every pair to three routes.

    One query reads each input once; the window equality in the join lets Spark
    drop join state once the watermark passes a window. Rows land in
    ``out_dir/route=json|flatjson|csv`` (a file sink, exactly once).
    """
    from feedwork.operators.joins import window_join
    from feedwork.plans.rates import _flat, fan_out_payloads
    trx = ingest.payments(trx_raw, keep_payload=True).withWatermark("event_ts", lateness).select(
        "msg_offset", "ts_ms", "event_ts", "cc_id", "cc_type", "shop_id", "shop_name", "fx", "fx_account",
        "amount_orig", "payload")
    rates = ingest.ingest_rates(fx_raw, "drop").withWatermark("fx_ts", lateness).select(
        "msg_offset", "fx_ms", "fx_ts", "fx", "fx_target", "fx_rate", "payload")
    pairs = window_join(trx, rates, ["fx", "fx_account"], ["fx", "fx_target"], "event_ts", "fx_ts", size,
                        left_name="trx", right_name="rate")
    routed = fan_out_payloads(_flat(pairs))
    return (routed.writeStream.format("json").partitionBy("route").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


# --------------------------------------------------------------------------- running totals

def run_running_totals(rows: DataFrame, keys: list[str], aggs: dict, out_dir: str, checkpoint: str,
                       type_label: str, trigger: dict | None = None):
    """Keep running totals per key and publish every update as JSON led by a type label.

    Update mode emits only the keys a micro-batch changed; each batch writes
    them to its own folder of the totals table and of the topic,
    so a replay never repeats, and a restart resumes from the checkpointed state
    without recounting.
    """
    totals = rows.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
    table, topic = os.path.join(out_dir, "totals"), os.path.join(out_dir, "topic")
    fields = [*keys, *aggs]

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_both(batch, exports.export_results(batch, type_label, fields), table, topic, batch_id)

    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())


def read_running_totals(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The totals after the last published update of each key."""
    rows = keyed.read_batches(spark, os.path.join(out_dir, "totals"))
    return keyed.latest_per_key(rows, keys, ["batch_id"]).drop("batch_id")


# --------------------------------------------------------------------------- duplicate alarms

DUPLICATE_TYPE = "result_duplicate_payments"


def run_duplicate_alarms(raw: DataFrame, out_dir: str, checkpoint: str, size: str = "30 seconds",
                         lateness: str = "1 hour", trigger: dict | None = None, type_label: str = DUPLICATE_TYPE):
    """Publish payment fingerprints seen more than once in a window, as they are found.

    Counts per ``(window, fingerprint)`` are kept in state until the watermark
    passes the window; every micro-batch publishes the fingerprints whose count
    it raised above one to an alarm table and, as JSON, to a topic folder.
    """
    trx = ingest.payments(raw).withWatermark("event_ts", lateness)
    counts = (trx.groupBy(F.window("event_ts", size).alias("w"), "cc_id", "fx", "fx_account", "amount_orig")
              .agg(F.count(F.lit(1)).alias("trx_no"))
              .select(F.col("w.start").alias("window_start"), "cc_id", "fx", "fx_account", "amount_orig", "trx_no"))
    table, topic = os.path.join(out_dir, "alarms"), os.path.join(out_dir, "topic")
    fields = ["window_start", "cc_id", "fx", "fx_account", "amount_orig", "trx_no"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        hits = batch.where(F.col("trx_no") > 1)
        write_both(hits, exports.export_results(hits, type_label, fields, ["window_start"]), table, topic, batch_id)

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())


def read_duplicate_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current alarms: per window and fingerprint, the latest published count."""
    rows = keyed.read_batches(spark, os.path.join(out_dir, "alarms"))
    keys = ["window_start", "cc_id", "fx", "fx_account", "amount_orig"]
    return keyed.latest_per_key(rows, keys, ["batch_id"]).select(*keys, "trx_no")


# --------------------------------------------------------------------------- payment monitor

#: What each result topic of the monitor counts payments by.
MONITOR_TOPICS = {"shop_count": ("shop_name",), "card_type_total": ("cc_type", "fx"),
                  "duplicate_alarm": ("window_start", "cc_id", "fx", "fx_account", "amount_orig")}
MONITOR_FIELDS = {"shop_name": "string", "cc_type": "string", "window_start": "timestamp", "cc_id": "string",
                  "fx": "string", "fx_account": "string", "amount_orig": "decimal(18,2)"}
MONITOR_TYPE = "result_"


def monitor_counts(raw: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Running counts for all of :data:`MONITOR_TOPICS` from one read of the payments.

    Each payment counts once for every topic, under the topic's fields; the others are
    null. So one aggregation, with one state and one checkpoint, serves all topics.
    No payment is too late to count, so the state keeps every key.
    """
    trx = windows.tumble(ingest.payments(raw), size).withColumn("shop_name", nfc_trimmed(F.col("shop_name")))
    entries = [F.struct(F.lit(topic).alias("topic"),
                        *[(F.col(f) if f in fields else F.lit(None)).cast(kind).alias(f) for f, kind in MONITOR_FIELDS.items()],
                        F.when(F.lit(topic == "card_type_total"), F.col("amount_orig")).alias("amount"))
               for topic, fields in MONITOR_TOPICS.items()]
    return trx.select(F.inline(F.array(*entries))).groupBy("topic", *MONITOR_FIELDS).agg(
        F.count("*").alias("trx_no"), F.sum("amount").cast("decimal(18,2)").alias("amount_total"))


def run_payment_monitor(raw: DataFrame, out_dir: str, checkpoint: str, size: str = "30 seconds",
                        trigger: dict | None = None):
    """Publish every count that a micro-batch changed as JSON, in one folder per topic.

    Duplicate alarms start at the second payment. A replayed batch replaces its own messages.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        news = batch.where("topic != 'duplicate_alarm' OR trx_no > 1")
        text = F.to_json(F.struct(
            F.concat(F.lit(MONITOR_TYPE), "topic").alias("type"),
            *[F.unix_millis(f).alias(f) if f == "window_start" else F.col(f) for f in MONITOR_FIELDS], "trx_no", "amount_total"))
        keyed.write_batch(news.select("topic", text.alias("value")), out_dir, batch_id, ["topic"], fmt="text")

    return (monitor_counts(raw, size).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())


def read_payment_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published state of every topic and key: counts only grow, so the greatest is the latest."""
    kinds = {"type": "string", **MONITOR_FIELDS, "window_start": "bigint", "trx_no": "bigint", "amount_total": "decimal(18,2)"}
    said = keyed.read_inserted(spark, out_dir, "value string", "text").select(
        F.from_json("value", ", ".join(f"{f} {kind}" for f, kind in kinds.items())).alias("m")).select("m.*")
    topic = F.substring("type", len(MONITOR_TYPE) + 1, 100).alias("topic")
    latest = said.groupBy(topic, *MONITOR_FIELDS).agg(
        F.max_by("amount_total", "trx_no").alias("amount_total"), F.max("trx_no").alias("trx_no"))
    return latest.withColumn("window_start", F.timestamp_millis("window_start")).select(
        "topic", *MONITOR_FIELDS, "trx_no", "amount_total")


# --------------------------------------------------------------------------- relay of a partitioned topic

RELAYED = "kafka_partition int, partition_offset bigint, arrival_ts timestamp, value string"


def run_partition_relay(messages: DataFrame, out_dir: str, checkpoint: str, start: int | dict[int, int] = 0,
                        trigger: dict | None = None):
    """Relay messages unchanged, each known by its partition and its offset there.

    ``start`` is the first offset to relay, for all partitions or for each one (0 where
    it isn't named). The file sink holds each message exactly once, also after restarts.
    To a Kafka topic, where a restart can repeat messages, send
    :func:`feedwork.streaming.topics.kafka_copies` instead.
    """
    first = F.lit(start if isinstance(start, int) else 0)
    for partition, offset in (start.items() if isinstance(start, dict) else ()):
        first = F.when(F.col("kafka_partition") == partition, offset).otherwise(first)
    rows = messages.where(F.col("partition_offset") >= first).select(
        "kafka_partition", "partition_offset", "arrival_ts", "value")
    return (rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
