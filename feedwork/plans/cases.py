"""Follow-up of disputed and suspicious payments: travel checks, points of compromise, settlements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators import ingest, running
from feedwork.operators.joins import lookup_join
from feedwork.plans.payments import payment_rows
from feedwork.sources.landed import load
from feedwork.sources.staging import stage

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places on a sphere, by the haversine formula."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    part = half[0] * half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def card_impossible_travel(spark: SparkSession, base_dir: str, max_kmh: float = 900.0) -> DataFrame:
    """Payments too far from the card's previous one for anyone to have travelled there at ``max_kmh``.

    Only payments at sites with valid coordinates are compared. They are numbered
    per card and joined to the number before, so that a busy card spreads over many tasks.
    """
    sites = load(spark, base_dir, "sensor_sites").select("site_id", "lat", "lon").where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    trx = payment_rows(spark, base_dir).select("msg_offset", "event_ts", "cc_id", "shop_id")
    located = stage(lookup_join(trx, sites, ["shop_id"], ["site_id"]).drop("shop_id", "site_id"), "located_payments")
    numbered = stage(running.sequence_index(located, ["cc_id"], ["event_ts", "msg_offset"],
                                            running.second_bucket("event_ts")), "card_payments")
    pairs = running.with_previous(numbered, ["cc_id"], "idx", ["msg_offset", "event_ts", "lat", "lon"])
    moved = (F.col("lat") != F.col("prev_lat")) | (F.col("lon") != F.col("prev_lon"))
    return pairs.where(moved).select(
        "msg_offset", F.col("prev_msg_offset").alias("prev_offset"), "cc_id",
        great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")).alias("distance_km"),
        ((F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) / 1_000_000).alias("gap_seconds"),
    ).where(F.col("distance_km") > max_kmh * F.col("gap_seconds") / 3600)


def common_purchase_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shop, how many of its cards had their first fraud only after they had paid there.

    A high rate points to the place where card data was stolen. Visits shrink to
    one row per shop and card before they meet the cards' first frauds.
    """
    trx = stage(payment_rows(spark, base_dir).select("msg_offset", "event_ts", "cc_id", "shop_id"), "visits")
    fraud = load(spark, base_dir, "chargebacks").where("is_fraud").select("msg_offset")
    hits = trx.join(fraud, "msg_offset", "left_semi").groupBy("cc_id").agg(F.min("event_ts").alias("hit_at"))
    visits = trx.groupBy("shop_id", "cc_id").agg(F.min("event_ts").alias("first_at"))
    return visits.join(hits, "cc_id", "left").groupBy("shop_id").agg(
        F.count("*").alias("cards"), F.count_if(F.col("first_at") < F.col("hit_at")).alias("hit_cards")).withColumn(
        "hit_rate", F.col("hit_cards") / F.col("cards"))


def shop_settlement_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each shop is owed per currency: sales and refunds less the disputed sales.

    Messages with equal text are one payment, sent again; a dispute of any copy
    withholds it once. Copies meet by a digest of their text.
    """
    disputes = load(spark, base_dir, "chargebacks").select("msg_offset", F.lit(True).alias("disputed")).distinct()
    sent = ingest.payments(load(spark, base_dir, "payment_feed"), keep_payload=True).select(
        "msg_offset", "shop_id", "fx", "amount_orig", F.unhex(F.sha2("payload", 256)).alias("message"))
    once = sent.join(disputes, "msg_offset", "left").groupBy("message", "shop_id", "fx", "amount_orig").agg(
        F.coalesce(F.bool_or("disputed"), F.lit(False)).alias("disputed"))
    amount = F.col("amount_orig")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).cast("decimal(18,2)")

    return once.groupBy("shop_id", "fx").agg(
        F.count("*").alias("payments"), total(amount > 0).alias("sales"), total(amount < 0).alias("refunds"),
        total((amount > 0) & F.col("disputed")).alias("withheld")).withColumn(
        "payout", (F.col("sales") + F.col("refunds") - F.col("withheld")).cast("decimal(18,2)"))
