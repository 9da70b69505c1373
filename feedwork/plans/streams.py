"""Streaming jobs run over the landed feeds.

Each function reads a landed feed as a file-backed topic, runs the restartable
streaming job with a checkpoint in a new run folder under the shared folder,
waits until the available input is processed, and returns what the job's sink
holds. Pointing the same job at Kafka only changes the source and sink
options (:mod:`feedwork.streaming.topics`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.times import utc_date, utc_hour
from feedwork.operators import ingest
from feedwork.operators.text import nfc_trimmed
from feedwork.plans.road import TABLE_COLUMNS, enrich_traffic
from feedwork.session import run_dir
from feedwork.sources.landed import load
from feedwork.streaming import jobs, keyed, limits, payments
from feedwork.streaming.carried import end_feed
from feedwork.streaming.topics import ENVELOPE, read_topic


def _feed(spark: SparkSession, base_dir: str, name: str, schema=ENVELOPE) -> DataFrame:
    return read_topic(spark, base_dir, schema=schema, file_name=f"{name}.parquet")


def _to_the_end(spark: SparkSession, job: str, start) -> str:
    """Run ``start(out)`` over all that has landed, then once more at the feed's end; returns ``out``."""
    out = run_dir(spark, job)
    jobs._run(start(out))
    end_feed(spark, out)
    jobs._run(start(out))
    return out


def card_fraud_alert_topic(spark: SparkSession, base_dir: str, lateness: str = "1 hour") -> DataFrame:
    """The fraud job over the payment topic: every alert is published once, when its window closes."""
    out = _to_the_end(spark, "fraud_alerts", lambda out: payments.run_fraud_alerts(
        _feed(spark, base_dir, "payment_feed"), out, lateness=lateness))
    return payments.read_fraud_alerts(spark, out).select("window_start", "cc_id", "trx_no")


def payment_conversion_topic(spark: SparkSession, base_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Every payment published once in its card's account currency, with the latest rate at its time."""
    out = _to_the_end(spark, "conversions", lambda out: payments.run_conversions(
        _feed(spark, base_dir, "payment_feed"), _feed(spark, base_dir, "fx_feed"), out, lateness))
    return payments.read_conversions(spark, out).select(*payments.CONVERTED)


def shop_totals_with_corrections(spark: SparkSession, base_dir: str, allowance: str = "10 minutes") -> DataFrame:
    """Each shop's totals per minute, published when the minute closes, and what came too late for them."""
    out = _to_the_end(spark, "shop_totals", lambda out: payments.run_shop_totals(
        _feed(spark, base_dir, "payment_feed"), out, allowance=allowance))
    return payments.read_shop_totals(spark, out)


def shop_payment_count_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running payment count of its shop, published with every payment as it arrives."""
    out = run_dir(spark, "shop_trace")
    trx = ingest.payments(_feed(spark, base_dir, "payment_feed")).withColumn("shop_name", nfc_trimmed(F.col("shop_name")))
    jobs._run(payments.run_trace(trx, "shop_name", out, "result_shop_payment_count"))
    return payments.read_trace(spark, out).select("msg_offset", F.col("key").alias("shop_name"), F.col("run_count").alias("trx_no"))


def message_archive_by_size(spark: SparkSession, base_dir: str, max_bytes: int = 65_536) -> DataFrame:
    """The manifest of the payment topic's archive: one row for each file of about ``max_bytes``."""
    out = _to_the_end(spark, "archive_by_size", lambda out: payments.run_archive(
        _feed(spark, base_dir, "payment_feed"), out, max_bytes))
    return payments.archive_manifest(spark, out)


def card_limit_authorization(spark: SparkSession, base_dir: str, limit: str = "500.00") -> DataFrame:
    """Every payment approved or declined as it arrives, by what its card has spent that day."""
    out = run_dir(spark, "card_limits")
    jobs._run(limits.run_card_limits(_feed(spark, base_dir, "payment_feed"), out, limit))
    return limits.read_decisions(spark, out).drop("topic")


def add_card_spending(relayed: DataFrame, out: str) -> DataFrame:
    """Take in all new messages of a relayed topic; each card's spending so far, repeated deliveries left out."""
    jobs._run(payments.run_card_spending(relayed, out))
    return payments.read_card_spending(relayed.sparkSession, out)


def message_relay_restartable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed relay messages relayed as JSON to a file sink, exactly once."""
    out = run_dir(spark, "relay")
    raw = jobs.relay_source(spark, base_dir, "relay_log.parquet")
    jobs._run(jobs.run_relay(raw, os.path.join(out, "sink"), os.path.join(out, "_checkpoint")))
    return jobs.read_relay(spark, os.path.join(out, "sink"))


def sensor_count_archive(spark: SparkSession, base_dir: str, max_records: int = 1000) -> DataFrame:
    """Running per-sensor counts archived as rolled JSON-line files, resolved to the final counts."""
    out = run_dir(spark, "sensor_archive")
    q = jobs.run_sensor_count_archive(_feed(spark, base_dir, "sensor_feed"), os.path.join(out, "archive"),
                                      os.path.join(out, "_checkpoint"), max_records=max_records,
                                      trigger={"availableNow": True})
    jobs._run(q)
    return jobs.read_sensor_archive(spark, os.path.join(out, "archive"))


def latest_rate_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """A keyed table of the current rate per pair, upserted as ticks stream in."""
    out = run_dir(spark, "latest_rates")
    rates = ingest.ingest_rates(_feed(spark, base_dir, "fx_feed"), "drop").select(
        "fx", "fx_target", "fx_ts", "fx_rate", F.col("msg_offset").alias("fx_offset"))
    table = os.path.join(out, "table")
    jobs._run(jobs.run_upsert(rates, table, os.path.join(out, "_checkpoint"), ["fx", "fx_target"],
                              ["fx_ts", "fx_offset"]))
    return keyed.read_upserted(spark, table, ["fx", "fx_target"], ["fx_ts", "fx_offset"], rates.schema).select(
        "fx", "fx_target", "fx_ts", "fx_rate", "fx_offset")


def sensor_latest_state(spark: SparkSession, base_dir: str, dedupe_horizon: str = "1 hour") -> DataFrame:
    """A keyed table of each sensor's newest reading, upserted as the stream flows."""
    out = run_dir(spark, "sensor_latest")
    raw = _feed(spark, base_dir, "sensor_feed").withWatermark("arrival_ts", dedupe_horizon)
    rows = ingest.sensors(raw).drop("kafka_partition", "arrival_ts", "status", "ts_ms")
    table = os.path.join(out, "table")
    jobs._run(jobs.run_upsert(rows, table, os.path.join(out, "_checkpoint"), ["sensor_id"],
                              ["sensor_ts", "msg_offset"]))
    cols = ["sensor_id", "sensor_ts", "msg_offset", *ingest.SENSOR_CHANNELS]
    return keyed.read_upserted(spark, table, ["sensor_id"], ["sensor_ts", "msg_offset"], rows.schema).select(*cols)


PAYMENT_TABLE = ("msg_offset bigint, event_ts timestamp, cc_id string, cc_type string, shop_id int, shop_name string, fx string, "
                 "fx_account string, amount_orig decimal(18,2), event_date date, event_hour int")
PAYMENT_TABLE_COLUMNS = [column.split()[0] for column in PAYMENT_TABLE.split(", ")]


def land_payments(raw: DataFrame, out: str, trigger: dict | None = None):
    """Stream payments into an hour-partitioned table merged by ``msg_offset``; bad messages quarantined."""
    parsed = ingest.parse_payments(raw)
    table, rejects, quarantine = (os.path.join(out, p) for p in ("table", "rejects", "quarantine"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col("status") == "ok").select(
                *PAYMENT_TABLE_COLUMNS[:-2], "arrival_ts",
                utc_date(F.col("event_ts")).alias("event_date"), utc_hour(F.col("event_ts")).alias("event_hour"))
            keyed.insert_new_keys(good, batch_id, table, rejects, ["msg_offset"], ["arrival_ts"],
                                  partition_by=["event_date", "event_hour"])
            keyed.write_batch(batch.where(F.col("status") == "bad").select("msg_offset", "arrival_ts", "reason", "raw"),
                              quarantine, batch_id)
        finally:
            batch.unpersist()

    return (parsed.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint"))
            .foreachBatch(load_batch).trigger(**(trigger or {"availableNow": True})).start())


def payment_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payments landed into a date- and hour-partitioned table, one row per message offset."""
    out = run_dir(spark, "payment_table")
    jobs._run(land_payments(_feed(spark, base_dir, "payment_feed"), out))
    return keyed.read_inserted(spark, os.path.join(out, "table"), PAYMENT_TABLE).select(*PAYMENT_TABLE_COLUMNS)


def load_road_readings(raw: DataFrame, sites: DataFrame, out: str, trigger: dict | None = None):
    """Conform, enrich and insert road readings keyed on ``(sensor_id, sensor_ts)``.

    Records failing the schema go to a quarantine folder; rows with a key that
    is already stored go to a reject table.
    """
    parsed = ingest.parse_road(raw)
    table, rejects, quarantine = (os.path.join(out, p) for p in ("table", "rejects", "quarantine"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = enrich_traffic(batch.where(F.col("status") == "ok"), sites).select(
                *TABLE_COLUMNS, "arrival_ts", "msg_offset", utc_date(F.col("sensor_ts")).alias("event_date"))
            keyed.insert_new_keys(good, batch_id, table, rejects, ["sensor_id", "sensor_ts"],
                                  ["arrival_ts", "msg_offset"], partition_by=["event_date"])
            keyed.write_batch(batch.where(F.col("status") != "ok").select("msg_offset", "arrival_ts", "raw"),
                              quarantine, batch_id)
        finally:
            batch.unpersist()

    return (parsed.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint"))
            .foreachBatch(load_batch).trigger(**(trigger or {"availableNow": True})).start())


def road_weather_keyed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored keyed road-weather table after loading the whole feed."""
    out = run_dir(spark, "road_keyed")
    road_envelope = ENVELOPE.__class__([f for f in ENVELOPE.fields if f.name != "kafka_partition"])
    raw = read_topic(spark, base_dir, schema=road_envelope, file_name="road_feed.parquet")
    sites = load(spark, base_dir, "sensor_sites")
    jobs._run(load_road_readings(raw, sites, out))
    stored = enrich_traffic(ingest.parse_road(raw), sites).select(*TABLE_COLUMNS).schema
    return keyed.read_inserted(spark, os.path.join(out, "table"), stored).select(*TABLE_COLUMNS)


def payment_rate_fan_out(spark: SparkSession, base_dir: str, size: str = "2 seconds") -> DataFrame:
    """The payment-rate window join published to three route folders by one checkpointed stream."""
    out = run_dir(spark, "fan_out")
    q = jobs.run_fan_out(_feed(spark, base_dir, "payment_feed"), _feed(spark, base_dir, "fx_feed"),
                         os.path.join(out, "routes"), os.path.join(out, "_checkpoint"), size)
    jobs._run(q)
    schema = "trx_offset bigint, fx_offset bigint, payload string, route string"
    return spark.read.schema(schema).json(os.path.join(out, "routes")).select(
        "trx_offset", "fx_offset", "route", "payload")


def payment_monitor_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop counts, card-type totals and duplicate alarms, published from one read of the payment topic."""
    out = run_dir(spark, "payment_monitor")
    jobs._run(jobs.run_payment_monitor(_feed(spark, base_dir, "payment_feed"), os.path.join(out, "topics"),
                                       os.path.join(out, "_checkpoint")))
    return jobs.read_payment_monitor(spark, os.path.join(out, "topics"))


def publish_card_type_totals(raw: DataFrame, out: str) -> DataFrame:
    """Publish the running totals per card type and currency of all new payments in ``raw``; the latest totals.

    Called again with the same ``out``, it resumes where it stopped.
    """
    totals = {"trx_count": F.count("*"), "amount_total": F.sum("amount_orig").cast("decimal(18,2)")}
    keys = ["cc_type", "fx"]
    jobs._run(jobs.run_running_totals(ingest.payments(raw), keys, totals, out, os.path.join(out, "_checkpoint"),
                                      "result_card_type_totals"))
    return jobs.read_running_totals(raw.sparkSession, out, keys).select(*keys, *totals)


def relay_partitions(messages: DataFrame, out: str, start: int | dict[int, int] = 0) -> DataFrame:
    """Relay all new messages of a partitioned topic to the result topic under ``out``; what it holds then."""
    jobs._run(jobs.run_partition_relay(messages, os.path.join(out, "topic"), os.path.join(out, "_checkpoint"), start))
    return messages.sparkSession.read.schema(jobs.RELAYED).parquet(os.path.join(out, "topic"))
