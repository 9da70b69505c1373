"""Whole landing jobs: every raw feed into typed tables, and joined payments through CSV files into the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwork.operators import exports, ingest
from feedwork.operators.joins import lookup_join
from feedwork.plans.rates import payment_rate_window_join
from feedwork.plans.tickets import rank_locations
from feedwork.session import run_database
from feedwork.sources import warehouse
from feedwork.sources.landed import load

#: How each feed's messages are typed, the column that identifies a message, and the one that keeps a rejected text.
PARSERS = {
    "payment_feed": (ingest.parse_payments, "msg_offset", "raw"), "fx_feed": (ingest.parse_rates, "msg_offset", "payload"),
    "sensor_feed": (ingest.parse_sensors, "msg_offset", "raw"),
    "sensor_messages": (ingest.parse_sensor_messages, "msg_offset", "raw"),
    "tag_feed": (ingest.parse_tags, "msg_offset", "raw"), "relay_log": (ingest.parse_relay_lines, "msg_offset", "raw"),
    "road_feed": (ingest.parse_road, "msg_offset", "raw"), "ticket_lines": (ingest.parse_ticket_lines, "line_id", "raw"),
}


def land_feed(spark: SparkSession, base_dir: str, feed: str, database: str) -> tuple[int, int, int, int]:
    """Land one feed; how many messages it has, how many are typed and rejected, and how many repeat an id.

    Messages are parsed and written once, apart by outcome. ``<database>.<feed>`` reads
    the typed ones in place, ``<database>.<feed>_rejected`` the others with their text.
    Tables that are there already stay as they are; a landing that stopped half-way starts again in a folder of its own.
    """
    parse, key, _ = PARSERS[feed]
    raw = load(spark, base_dir, feed)
    typed, rejected = f"{database}.{feed}", f"{database}.{feed}_rejected"
    if not warehouse.table_exists(spark, rejected):
        messages = parse(raw).dropDuplicates([key])
        folder = f"{spark.catalog.getDatabase(database).locationUri}/{feed}_messages_{uuid.uuid4().hex[:10]}"
        fields = StructType([f for f in messages.schema if f.name != "status"])
        messages.withColumn("status", F.when(F.col("status") == "ok", "ok").otherwise("rejected")).write.partitionBy(
            "status").parquet(folder)
        warehouse.external_table(spark, typed, fields, f"{folder}/status=ok", fmt="parquet")
        warehouse.external_table(spark, rejected, fields, f"{folder}/status=rejected", fmt="parquet")
    landed, ids = raw.agg(F.count("*"), F.count_distinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))).first()
    counts = landed, spark.table(typed).count(), spark.table(rejected).count(), landed - ids
    if counts[0] != sum(counts[1:]):
        raise RuntimeError(f"{feed}: {landed} messages landed, but the tables account for {sum(counts[1:])}")
    return counts


def feed_landing_reconciliation(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Land every feed and account for each message: typed, rejected, or a copy of one with the same id.

    ``<database>.quarantine`` is a view of all rejected messages with their feed and id.
    Without a ``database`` the run makes one of its own.
    """
    db = database or run_database(spark, "landing")[0]
    rows = [(feed, *land_feed(spark, base_dir, feed, db)) for feed in PARSERS]
    parts = [f"SELECT '{feed}' AS feed, {key} AS message_id, {text} AS message FROM {db}.{feed}_rejected"
             for feed, (_, key, text) in PARSERS.items()]
    spark.sql(f"CREATE OR REPLACE VIEW {db}.quarantine AS {' UNION ALL '.join(parts)}")
    return spark.createDataFrame(rows, "feed string, landed bigint, typed bigint, rejected bigint, copies bigint")


#: Files of joined payments and rates, as an external table declares them.
PAIR_SCHEMA = ("timestamp bigint, cc_id string, cc_type string, shop_id int, shop_name string, amount_orig decimal(18,2), "
               "fx string, fx_target string, timestamp_fx bigint, fx_rate double")
#: How such files are read, so that quotes, line breaks, blanks and empty texts come back unchanged. No field is ever
#: null, so a lone control character stands for null instead of the empty text.
PAIR_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\x01"}
#: Lines of such a file at most, as one task reads a file whole.
PAIR_FILE_LINES = 1_000_000


def land_pairs(pairs: DataFrame, folder: str, table: str) -> DataFrame:
    """Add ``pairs`` to the compressed CSV files in ``folder`` and read all of them through the external table ``table``."""
    pairs.select(exports.export_csv(pairs)).write.mode("append").option("maxRecordsPerFile", PAIR_FILE_LINES).text(
        folder, compression="gzip")
    return warehouse.external_table(pairs.sparkSession, table, StructType.fromDDL(PAIR_SCHEMA), folder, **PAIR_OPTIONS)


def payment_warehouse_refresh(spark: SparkSession, base_dir: str, cut: str = "2024-05-06T10:00:00Z", ids=(1, 6, 9),
                              database: str | None = None) -> DataFrame:
    """Locations ranked by payments after a second landing, with their counts from before it.

    Pairs of payments and rates land as CSV files in two steps, those before ``cut``
    first. After each, the files are copied to an ORC table and the stored location
    join is built anew. Each of ``ids`` gets a view ``<database>.atm_<id>`` of the join.
    A second run in the same ``database`` lands new files and points the tables to them.

    There are as many pairs as payments and rates meet, so they grow faster than the feeds where these get denser.
    Each landing therefore joins its own windows, and pairs are written only where they are to be kept.
    """
    db = database or run_database(spark, "payment_warehouse")[0]
    folder = f"{spark.catalog.getDatabase(db).locationUri}/pair_files_{uuid.uuid4().hex[:10]}"
    sites = load(spark, base_dir, "sensor_sites").select("site_id", "city", "lat", "lon")
    pairs = payment_rate_window_join(spark, base_dir)
    early = F.col("window_start") < F.lit(cut).cast("timestamp")
    builds = []
    for landed in (early, ~early):
        files = land_pairs(pairs.where(landed), folder, f"{db}.pair_files")
        copy = warehouse.store_build(files, f"{db}.pairs")
        located = lookup_join(copy, sites, ["shop_id"], ["site_id"]).drop("site_id").withColumnRenamed("shop_id", "atmid")
        builds.append(warehouse.store_build(located, f"{db}.payment_locations"))
    for i in ids:
        spark.sql(f"CREATE OR REPLACE VIEW {db}.atm_{i} AS SELECT * FROM {db}.payment_locations WHERE atmid = {i}")
    stale = builds[0].groupBy("atmid").agg(F.count("*").alias("stale_count"))
    return rank_locations(builds[1]).join(stale, "atmid", "left").select(
        "atmid", "city", "lat", "lon", F.coalesce("stale_count", F.lit(0)).alias("stale_count"), "trx_count", "position")
