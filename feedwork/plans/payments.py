"""Card-payment jobs over the landed payment topic.

Each public function takes ``(spark, base_dir)``, reads the landed tables under
``base_dir`` and returns the job's result as a DataFrame (lazy unless the job
has to write a table first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.times import hour_start
from feedwork.operators import ingest, reports, routing, running, windows
from feedwork.operators.exports import export_results
from feedwork.operators.joins import lookup_join
from feedwork.operators.text import nfc_trimmed
from feedwork.session import run_database
from feedwork.sources import warehouse
from feedwork.sources.landed import load
from feedwork.sources.staging import stage


def payment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good payments of the landed payment topic."""
    return ingest.payments(load(spark, base_dir, "payment_feed"))


def payment_ingest(spark: SparkSession, base_dir: str, on_error: str = "quarantine",
                   database: str | None = None) -> DataFrame:
    """Every payment message typed, or kept aside as ``bad`` with its raw text.

    In quarantine mode the rows are stored as ``<database>.payments``, and the bad
    ones with their reason as ``<database>.payments_quarantine``; without a
    ``database`` the run makes one of its own.
    """
    out = ingest.ingest_transactions(load(spark, base_dir, "payment_feed"), on_error)
    if on_error == "quarantine":
        out = warehouse.land_checked(out, f"{database or run_database(spark, 'payments')[0]}.payments")
    cols = ["msg_offset", "status", "event_ts", "cc_id", "cc_type", "shop_id", "shop_name", "fx", "fx_account",
            "amount_orig", "fx_pair", "raw"]
    if on_error != "quarantine":
        out = out.withColumn("status", F.lit("ok"))
    return out.select(*cols)


def card_fraud_alerts(spark: SparkSession, base_dir: str, size: str = "30 seconds", at_least: float = 40.0) -> DataFrame:
    """Cards with more than one payment of at least 40 within a 30-second window."""
    return windows.card_fraud_alerts(payment_rows(spark, base_dir), size, at_least)


def card_burst_first_amount(spark: SparkSession, base_dir: str, size: str = "30 seconds",
                            at_least: float = 40.0) -> DataFrame:
    """Cards with several payments in a window whose first payment is at least 40."""
    return windows.card_bursts(payment_rows(spark, base_dir), size, at_least)


def window_volume_alarm(spark: SparkSession, base_dir: str, size: str = "30 seconds") -> DataFrame:
    """Windows with more than one payment, naming the first payment's fingerprint."""
    return windows.window_volume(payment_rows(spark, base_dir), size)


def duplicate_payment_alarm(spark: SparkSession, base_dir: str, size: str = "30 seconds") -> DataFrame:
    """Payment fingerprints seen more than once within a window."""
    return windows.duplicate_transactions(payment_rows(spark, base_dir), size)


def amount_dispatch(spark: SparkSession, base_dir: str, cut: float = 40.01, overlap: bool = True) -> DataFrame:
    """Payments routed above and below the cut from one read of the feed."""
    routed = routing.dispatch_by_amount(payment_rows(spark, base_dir), cut, overlap)
    return routed.select("msg_offset", "route", "cc_id", "cc_type", "amount_orig", "fx")


def approval_labels(spark: SparkSession, base_dir: str, limit: float = 40.0) -> DataFrame:
    """Every payment labelled ``okay`` (auto approval) or ``nok`` (verification required)."""
    out = routing.label_approvals(payment_rows(spark, base_dir), limit)
    return out.select("msg_offset", "type", "subtype", "cc_id", "fx", "amount_orig")


def card_type_currency_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running totals per card type and payment currency (no conversion)."""
    return reports.sum_per_card_currency(payment_rows(spark, base_dir)).select(
        "cc_type", "fx", "trx_count", "amount_total")


def shop_payment_count_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running payment count per shop name, one row per payment in arrival order.

    Shop names are trimmed and NFC-normalised. The running count is computed per
    ``(shop, arrival second)`` and offset by the earlier seconds' totals, so the
    hot shop is spread over many tasks (see :mod:`feedwork.operators.running`).
    """
    trx = stage(payment_rows(spark, base_dir).select(
        "msg_offset", "arrival_ts", nfc_trimmed(F.col("shop_name")).alias("shop_name")), "shop_trace")
    traced = running.sequence_index(trx, ["shop_name"], ["arrival_ts", "msg_offset"],
                                    running.second_bucket("arrival_ts"), idx_col="trx_no")
    return traced.select("msg_offset", "shop_name", F.col("trx_no").cast("bigint").alias("trx_no"))


def tumbling_window_assign(spark: SparkSession, base_dir: str, size: str = "30 seconds",
                           lateness: str | None = None, processing_time: bool = False) -> DataFrame:
    """Each payment with the tumbling window that holds it: by event time, or with
    ``processing_time`` by the time the broker received it (``arrival_ts``)."""
    trx = payment_rows(spark, base_dir)
    out = windows.tumble(trx, size, "arrival_ts" if processing_time else "event_ts", lateness)
    return out.select("msg_offset", "event_ts", "window_start", "window_end")


def card_velocity_sliding(spark: SparkSession, base_dir: str, size: str = "60 seconds", slide: str = "10 seconds",
                          at_least: int = 3) -> DataFrame:
    """Cards with three or more payments inside a sliding one-minute window."""
    return windows.card_velocity(payment_rows(spark, base_dir), size, slide, at_least)


def card_session_activity(spark: SparkSession, base_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Each card's payments grouped into sessions split by more than ``gap`` of inactivity."""
    out = windows.sessions(payment_rows(spark, base_dir), "cc_id", "event_ts", gap,
                           {"payments": F.count(F.lit(1)), "amount_total": F.sum("amount_orig")})
    return out.select("cc_id", "session_start", "session_end", "payments",
                      F.col("amount_total").cast("decimal(18,2)").alias("amount_total"))


def late_payment_audit(spark: SparkSession, base_dir: str, late_after_s: int = 60) -> DataFrame:
    """How late payments arrive relative to their event time, per hour."""
    return reports.late_arrivals(payment_rows(spark, base_dir), late_after_s).select(
        "hour_start", "payments", "late", "early", "max_delay_s")


def shop_hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly payment count, exact amount and distinct cards per shop and currency."""
    return reports.hourly_revenue(payment_rows(spark, base_dir), ("shop_id", "fx")).select(
        "shop_id", "hour_start", "fx", "trx_count", "amount_total", "cards")


def top_shops_by_volume(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` shops with the most payments, with their exact totals."""
    per_shop = (payment_rows(spark, base_dir).groupBy("shop_id")
                .agg(F.count(F.lit(1)).alias("trx_count"),
                     F.sum("amount_orig").cast("decimal(18,2)").alias("amount_total")))
    return reports.top_k(per_shop, k, [F.desc("trx_count"), F.asc("shop_id")]).select(
        "shop_id", "trx_count", "amount_total", "position")


def shop_distinct_cards_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per shop and hour (HyperLogLog++), exact payment counts."""
    trx = payment_rows(spark, base_dir)
    out = reports.approx_distinct(trx, ["shop_id", hour_start(F.col("event_ts")).alias("hour_start")], "cc_id", rsd)
    return out.select("shop_id", "hour_start", "payments", "cards")


def amount_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per payment currency."""
    return reports.approx_quantiles(payment_rows(spark, base_dir), ["fx"], "amount_orig",
                                    {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy).select(
        "fx", "n", "p50", "p90", "p99")


def payment_geo_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with the city and coordinates of their shop's site."""
    trx = payment_rows(spark, base_dir)
    sites = load(spark, base_dir, "sensor_sites").select("site_id", "city", "lat", "lon")
    out = lookup_join(trx, sites, ["shop_id"], ["site_id"])
    return out.select("msg_offset", "shop_id", "cc_id", "amount_orig", "city", "lat", "lon")


#: Levels of the place report, from the groups of the widest to those of the narrowest.
PLACE_LEVELS = {"all": [], "country": ["country"], "city": ["country", "city"], "shop": ["country", "city", "shop_id"]}


def payment_place_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, their exact sum and distinct cards per currency for shops, cities, countries and overall.

    Spellings of a city that differ in case, padding or accent encoding count as one. Payments of unknown places stay, under null.
    """
    sites = load(spark, base_dir, "sensor_sites").select("site_id", "country", F.lower(nfc_trimmed(F.col("city"))).alias("city"))
    trx = payment_rows(spark, base_dir).select("shop_id", "fx", "cc_id", "amount_orig")
    paid = trx.groupBy("shop_id", "fx", "cc_id").agg(F.count("*").alias("n"), F.sum("amount_orig").alias("amount"))
    placed = lookup_join(paid, sites, ["shop_id"], ["site_id"], "left")
    places = PLACE_LEVELS["shop"]
    level = F.element_at(F.array(*[F.lit(name) for name in PLACE_LEVELS]), F.lit(len(places) + 1) - F.bit_count(F.grouping_id()).cast("int"))
    return placed.groupingSets([[*columns, "fx"] for columns in PLACE_LEVELS.values()], *places, "fx").agg(
        level.alias("level"), F.sum("n").alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount_total"),
        F.count_distinct("cc_id").alias("cards")).select("level", *places, "fx", "payments", "amount_total", "cards")


#: Expected JSON kind of each payment field.
PAYMENT_FIELD_KINDS = {"timestamp": "integer", "cc_id": "string", "cc_type": "string", "shop_id": "integer",
                       "shop_name": "string", "fx": "string", "fx_account": "string", "amount_orig": "number"}


def feed_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment field: messages that lack it and messages that carry the wrong JSON type."""
    return reports.field_profile(load(spark, base_dir, "payment_feed"), PAYMENT_FIELD_KINDS)


def payment_retry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of each byte-identical payment message, with its number of copies."""
    from feedwork.operators.dedup import first_copies
    raw = load(spark, base_dir, "payment_feed").where(F.col("value").isNotNull())
    return first_copies(raw, ["value"]).select("msg_offset", "arrival_ts", "value", "copies")


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per disputed ``msg_offset``: ``fraud`` when any dispute says so."""
    cb = load(spark, base_dir, "chargebacks")
    return cb.groupBy("msg_offset").agg(F.max(F.col("is_fraud").cast("int")).cast("boolean").alias("fraud"))


def shop_dispute_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each shop's payments that were disputed, and how many were fraud."""
    trx = payment_rows(spark, base_dir).select("msg_offset", "shop_id")
    joined = trx.join(_labels(spark, base_dir), "msg_offset", "left")
    return (joined.groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.col("fraud").isNotNull()).alias("disputed"),
                 F.count_if(F.col("fraud")).alias("fraud"))
            .withColumn("dispute_rate", F.col("disputed") / F.col("payments")))


def _rule_outcomes(spark: SparkSession, base_dir: str, size: str, at_least: float) -> DataFrame:
    """Every payment with ``flag`` (the documented rule fires) and ``pos`` (charged back as fraud)."""
    trx = stage(payment_rows(spark, base_dir).select("msg_offset", "cc_id", "event_ts", "amount_orig"), "rule_input")
    alerts = windows.card_fraud_alerts(trx, size, at_least).select("window_start", "cc_id", F.lit(True).alias("_alert"))
    big = F.col("amount_orig") >= F.lit(at_least).cast("decimal(18,2)")
    flagged = (windows.tumble(trx.select("msg_offset", "cc_id", "event_ts", "amount_orig"), size)
               .join(alerts, ["window_start", "cc_id"], "left")
               .withColumn("flag", big & F.coalesce(F.col("_alert"), F.lit(False))))
    return flagged.join(_labels(spark, base_dir), "msg_offset", "left").withColumn(
        "pos", F.coalesce(F.col("fraud"), F.lit(False)))


def _confusion(scored: DataFrame, keys: list) -> DataFrame:
    m = scored.groupBy(*keys).agg(F.count_if(F.col("flag") & F.col("pos")).alias("tp"),
                                  F.count_if(F.col("flag") & ~F.col("pos")).alias("fp"),
                                  F.count_if(~F.col("flag") & F.col("pos")).alias("fn"),
                                  F.count_if(~F.col("flag") & ~F.col("pos")).alias("tn"))
    return m.select(*keys, "tp", "fp", "fn", "tn",
                    F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                    F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def fraud_rule_backtest(spark: SparkSession, base_dir: str, size: str = "30 seconds", at_least: float = 40.0) -> DataFrame:
    """Confusion counts, precision and recall of the documented fraud rule against chargebacks."""
    return _confusion(_rule_outcomes(spark, base_dir, size, at_least), [])


def fraud_rule_backtest_by_hour(spark: SparkSession, base_dir: str, size: str = "30 seconds",
                                at_least: float = 40.0) -> DataFrame:
    """The fraud rule's confusion counts, precision and recall per UTC hour of event time."""
    scored = _rule_outcomes(spark, base_dir, size, at_least).withColumn("hour_start", hour_start(F.col("event_ts")))
    return _confusion(scored, ["hour_start"])


def result_json_envelope(spark: SparkSession, base_dir: str, type_label: str = "result_card_fraud_alerts") -> DataFrame:
    """Card fraud alerts published to a result topic as JSON objects led by a type label; what the topic holds."""
    alerts = card_fraud_alerts(spark, base_dir)
    text = export_results(alerts, type_label, ["window_start", "cc_id", "trx_no"], ms_fields=["window_start"])
    return stage(alerts.select("window_start", "cc_id", text.alias("json")), "result_topic")


def dispute_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disputes per shop and stated reason: cases, disputed payments, fraud cases and disputed amount.

    Every chargeback case on a good payment counts once; a missing reason is
    reported as ``unknown``. The disputed amount sums each disputed payment once
    per reason, exactly.
    """
    trx = payment_rows(spark, base_dir).select("msg_offset", "shop_id", "amount_orig")
    cases = load(spark, base_dir, "chargebacks").select(
        "case_id", "msg_offset", F.coalesce(F.col("reason"), F.lit("unknown")).alias("reason"), "is_fraud")
    joined = cases.join(trx, "msg_offset")
    per_payment = (joined.groupBy("shop_id", "reason", "msg_offset")
                   .agg(F.count(F.lit(1)).alias("_cases"), F.count_if("is_fraud").alias("_fraud"),
                        F.max("amount_orig").alias("_amount")))
    return (per_payment.groupBy("shop_id", "reason")
            .agg(F.sum("_cases").alias("cases"), F.count(F.lit(1)).alias("payments"),
                 F.sum("_fraud").alias("fraud_cases"),
                 F.sum("_amount").cast("decimal(18,2)").alias("amount_disputed")))
