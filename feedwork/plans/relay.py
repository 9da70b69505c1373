"""Relay jobs over the transactional text topic: parsing, committed reads and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators import answers, dedup, ingest, running
from feedwork.operators.service import Fetch
from feedwork.session import run_database
from feedwork.sources import warehouse
from feedwork.sources.landed import load

#: Result label of the relay job.
RELAY_TYPE = "TEST - Exactly Once"


def relay_line_parse(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Every line with a comma parsed into message id and sent time.

    All lines are stored as ``<database>.relay_lines``, and those that do not parse, with
    the reason, as ``<database>.relay_lines_quarantine``; without a ``database`` the run makes one of its own.
    """
    stored = warehouse.land_checked(ingest.parse_relay_lines(load(spark, base_dir, "relay_log")),
                                    f"{database or run_database(spark, 'relay')[0]}.relay_lines")
    return stored.where("status = 'ok'").select("msg_offset", "committed", "msg_id", "current_time", "current_ts")


def committed_rows(raw: DataFrame, start=None) -> DataFrame:
    """Committed messages from ``start`` (``None``/``"earliest"`` or an arrival time) on."""
    rows = ingest.committed(raw)
    if start not in (None, "earliest"):
        rows = rows.where(F.col("arrival_ts") >= F.lit(start).cast("timestamp"))
    return rows


def committed_message_read(spark: SparkSession, base_dir: str, start=None) -> DataFrame:
    """Committed messages only, numbered in arrival order."""
    rows = committed_rows(load(spark, base_dir, "relay_log"), start).select("msg_offset", "arrival_ts", "line")
    return running.numbered(rows, ["arrival_ts", "msg_offset"], "seq").select("msg_offset", "arrival_ts", "line", "seq")


def relay_messages(raw: DataFrame, type_label: str = RELAY_TYPE) -> DataFrame:
    """Committed, parseable relay lines as result rows with their JSON text."""
    parsed = ingest.parse_relay_lines(ingest.committed(raw)).where(F.col("status") == "ok")
    out = parsed.select("msg_offset", F.lit(type_label).alias("type"), "msg_id", "current_time")
    return out.withColumn("json", F.to_json(F.struct("type", "msg_id", F.col("current_time").alias("Current_time_is"))))


def _committed_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir, "relay_log")
    return ingest.parse_relay_lines(ingest.committed(raw)).where(F.col("status") == "ok")


def relay_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message ids missing from the committed stream, as gaps between delivered ids."""
    return dedup.id_gaps(_committed_parsed(spark, base_dir), "msg_id")


def relay_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message ids delivered more than once, with the first delivery's offset."""
    return dedup.repeated(_committed_parsed(spark, base_dir), "msg_id").select("msg_id", "copies", "first_offset")


def answered_messages(raw: DataFrame, out: str, url: str, timeout: float = 5.0, fetch: Fetch | None = None,
                      type_label: str = "result_answered_messages") -> DataFrame:
    """Committed messages with an external service's answer about their message id; what the result topic holds.

    Answers are stored under ``out``. Called again with the same ``out``, only ids without an answer are asked about,
    and only messages that are not yet in the topic are published.
    """
    rows = ingest.parse_relay_lines(ingest.committed(raw)).where("status = 'ok'").select("msg_offset", "msg_id")
    answers.ask_missing(rows.select(F.col("msg_id").cast("string").alias("id")), f"{out}/answers", url, timeout, fetch)
    return answers.publish_answered(rows, "msg_id", f"{out}/answers", f"{out}/topic", type_label)
