"""Payment jobs on running topics: alerts, shop totals, conversions, count traces and an archive.

Each job publishes a row once, when nothing that can still arrive would change it.
All of them resume where they stopped, see :mod:`feedwork.streaming.carried`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.functions.times import duration_ms, window_start
from feedwork.operators import ingest, running
from feedwork.operators.exports import export_results
from feedwork.operators.joins import asof_join
from feedwork.streaming.carried import clock_of, clock_row, clock_time, read_part, run_carried, with_clock
from feedwork.streaming.topics import OFFSET_BITS, message_id

# --------------------------------------------------------------------------- fraud alerts

ALERTS = "window_start timestamp, cc_id string, trx_no bigint, value string, clock_ms bigint, part string"


def run_fraud_alerts(raw: DataFrame, out: str, size: str = "30 seconds", at_least: float = 40.0, lateness: str = "1 hour",
                     type_label: str = "result_card_fraud_alerts", trigger: dict | None = None):
    """Publish cards with several payments of ``at_least`` in a window, once for each window, when it closes.

    A window closes when the event clock has passed it by ``lateness``. Payments dated after
    their arrival count in their own window but don't move the clock. Payments whose
    window has closed before they arrive are left out.
    """
    def step(news: DataFrame, before: DataFrame, ended: bool) -> DataFrame:
        closed_ms, clock = clock_of(before), clock_of(before, news.select(clock_time().alias("clock_ms")))
        end = F.unix_millis("window_start") + duration_ms(size)
        large = news.where(F.col("amount_orig") >= F.lit(at_least).cast("decimal(18,2)")).groupBy(
            window_start(F.col("event_ts"), size).alias("window_start"), "cc_id").agg(F.count("*").alias("trx_no"))
        if closed_ms is not None:
            large = large.where(end > closed_ms - duration_ms(lateness))
        counts = before.where("part = 'open'").select("window_start", "cc_id", "trx_no").unionByName(large).groupBy(
            "window_start", "cc_id").agg(F.sum("trx_no").alias("trx_no"))
        part = F.when(is_closed(end, clock, lateness, ended), "alert").otherwise("open")
        text = export_results(counts, type_label, ["window_start", "cc_id", "trx_no"], ["window_start"])
        rows = counts.withColumn("part", part).where("part = 'open' OR trx_no > 1").withColumn(
            "value", F.when(F.col("part") == "alert", text))
        return rows.unionByName(news.sparkSession.range(1).select(*clock_row(clock)), allowMissingColumns=True)

    return run_carried(ingest.payments(raw).select("arrival_ts", "event_ts", "cc_id", "amount_orig"), out, ALERTS, step, trigger=trigger)


def is_closed(end_ms: Column, clock_ms: int | None, lateness: str, ended: bool) -> Column:
    """Whether nothing can still arrive for a window that ends at ``end_ms``."""
    return F.lit(ended) | (F.lit(False) if clock_ms is None else end_ms <= clock_ms - duration_ms(lateness))


def read_fraud_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Published alerts; ``value`` is the message."""
    return read_part(spark, out, ALERTS, "alert").drop("clock_ms")


# --------------------------------------------------------------------------- shop totals with corrections

TOTALS = ("shop_id int, window_start timestamp, trx_no bigint, amount_total decimal(18,2), late_no bigint, "
          "late_total decimal(18,2), clock_ms bigint, part string")


def run_shop_totals(raw: DataFrame, out: str, size: str = "1 minute", allowance: str = "10 minutes", trigger: dict | None = None):
    """Publish each shop's totals of a window once, when it closes, and payments after that as corrections.

    The event clock at a payment is set by all payments that arrived before, whatever
    batch they came in, so batches don't decide what is late.
    """
    def step(news: DataFrame, before: DataFrame, ended: bool) -> DataFrame:
        end = F.unix_millis("window_start") + duration_ms(size)
        rows = with_clock(news, clock_of(before)).withColumn("window_start", window_start(F.col("event_ts"), size)).withColumn(
            "late", F.coalesce(end <= F.col("clock_ms") - duration_ms(allowance), F.lit(False)))
        totals = rows.groupBy("shop_id", "window_start", "late").agg(
            F.count("*").alias("n"), F.sum("amount_orig").cast("decimal(18,2)").alias("amount"))
        late = totals.where("late").select("shop_id", "window_start", F.col("n").alias("late_no"), F.col("amount").alias("late_total"),
                                           F.lit("correction").alias("part"))
        clock = clock_of(before, news.select(clock_time().alias("clock_ms")))
        in_time = before.where("part = 'open'").select("shop_id", "window_start", "trx_no", "amount_total").union(
            totals.where("NOT late").select("shop_id", "window_start", "n", "amount")).groupBy("shop_id", "window_start").agg(
            F.sum("trx_no").alias("trx_no"), F.sum("amount_total").cast("decimal(18,2)").alias("amount_total"))
        in_time = in_time.withColumn("part", F.when(is_closed(end, clock, allowance, ended), "total").otherwise("open"))
        return in_time.unionByName(late, allowMissingColumns=True).unionByName(
            news.sparkSession.range(1).select(*clock_row(clock)), allowMissingColumns=True)

    return run_carried(ingest.payments(raw).select("msg_offset", "arrival_ts", "event_ts", "shop_id", "amount_orig"), out, TOTALS, step,
                       trigger=trigger)


def read_shop_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals and corrections of each shop and window."""
    values = {"trx_no": "bigint", "amount_total": "decimal(18,2)", "late_no": "bigint", "late_total": "decimal(18,2)"}
    published = read_part(spark, out, TOTALS, "total").unionByName(read_part(spark, out, TOTALS, "correction"))
    return published.groupBy("shop_id", "window_start").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in values.items()])


# --------------------------------------------------------------------------- conversion into the card's currency

CONVERSIONS = ("msg_offset bigint, cc_id string, fx string, fx_account string, amount_orig decimal(18,2), time timestamp, "
               "fx_offset bigint, fx_rate double, amount_account double, value string, clock_ms bigint, part string")
CONVERTED = ["msg_offset", "cc_id", "fx", "fx_account", "amount_orig", "fx_offset", "fx_rate", "amount_account"]


def run_conversions(trx_raw: DataFrame, fx_raw: DataFrame, out: str, lateness: str = "1 hour",
                    type_label: str = "result_converted_payments", trigger: dict | None = None):
    """Publish each payment once with the newest rate of its currencies at or before its time.

    Payments wait until no rate for them can still arrive. Of the rates, those after the time up
    to which both feeds are complete are carried on, and the newest of each pair before. Payments
    and rates meet by currency pair and second, so a frequent pair is spread over many tasks.
    """
    trx = ingest.payments(trx_raw).select(
        F.lit("payment").alias("feed"), "msg_offset", "arrival_ts", F.col("event_ts").alias("time"), "fx", "fx_account", "cc_id",
        "amount_orig", F.lit(None).cast("double").alias("fx_rate"))
    ticks = ingest.ingest_rates(fx_raw, "drop").select(
        F.lit("rate").alias("feed"), "msg_offset", "arrival_ts", F.col("fx_ts").alias("time"), "fx",
        F.col("fx_target").alias("fx_account"), F.lit(None).cast("string").alias("cc_id"),
        F.lit(None).cast("decimal(18,2)").alias("amount_orig"), "fx_rate")

    def step(news: DataFrame, before: DataFrame, ended: bool) -> DataFrame:
        clocks = {f"{feed}_clock": clock_of(before, news.where(F.col("feed") == feed).select(clock_time("time").alias("clock_ms")),
                                            f"{feed}_clock") for feed in ("payment", "rate")}
        rates = before.where("part = 'rate'").select("fx", "fx_account", "time", "fx_offset", "fx_rate").unionByName(
            news.where("feed = 'rate'").select("fx", "fx_account", "time", F.col("msg_offset").alias("fx_offset"), "fx_rate"))
        paid = ["msg_offset", "cc_id", "fx", "fx_account", "amount_orig", "time"]
        waiting = before.where("part = 'open'").select(*paid).unionByName(news.where("feed = 'payment'").select(*paid))

        same = F.col("fx") == F.col("fx_account")
        settled = same | is_closed(F.unix_millis("time") + 1, clocks["rate_clock"], lateness, ended)
        matched = asof_join(waiting.where(settled), rates, ["fx", "fx_account"], ["fx", "fx_account"], "time", "time",
                            ["fx_offset", "fx_rate"], "fx_offset", value_name="rate")
        done = matched.withColumn("fx_offset", F.when(~same, F.col("rate.fx_offset"))).withColumn(
            "fx_rate", F.when(same, 1.0).otherwise(F.col("rate.fx_rate"))).withColumn(
            "amount_account", F.col("amount_orig").cast("double") * F.col("fx_rate")).drop("rate")
        done = done.withColumn("value", export_results(done, type_label, CONVERTED)).withColumn("part", F.lit("converted"))

        complete = None if None in clocks.values() else min(clocks.values()) - duration_ms(lateness)
        past = F.lit(False) if complete is None else F.unix_millis("time") <= complete
        newest = rates.where(past).groupBy("fx", "fx_account").agg(
            F.max(F.struct("time", "fx_offset", "fx_rate")).alias("r")).select("fx", "fx_account", "r.*")
        carried = [waiting.where(~settled).withColumn("part", F.lit("open")),
                   rates.where(~past).unionByName(newest).withColumn("part", F.lit("rate")),
                   *[news.sparkSession.range(1).select(*clock_row(clock, name)) for name, clock in clocks.items()]]
        for rows in carried:
            done = done.unionByName(rows, allowMissingColumns=True)
        return done

    return run_carried(trx.unionByName(ticks), out, CONVERSIONS, step, trigger=trigger)


def read_conversions(spark: SparkSession, out: str) -> DataFrame:
    """Published payments; ``value`` is the message."""
    return read_part(spark, out, CONVERSIONS, "converted").select(*CONVERTED, "value")


# --------------------------------------------------------------------------- running traces

TRACE = "msg_offset bigint, key string, run_count bigint, run_sum bigint, value string, part string"


def run_trace(rows: DataFrame, key: str, out: str, type_label: str, value: str | None = None, trigger: dict | None = None):
    """Publish, for every row as it arrives, how many rows its key has had, and the sum of ``value``.

    A batch's rows are numbered by key and arrival second in parallel; the key's total of
    earlier batches is added. Rows without a key are left out. ``rows`` has ``msg_offset`` and ``arrival_ts``.
    """
    def step(news: DataFrame, before: DataFrame, ended: bool) -> DataFrame:
        added = F.coalesce(F.col(value).cast("bigint"), F.lit(0)) if value else F.lit(0).cast("bigint")
        news = news.select("msg_offset", "arrival_ts", F.col(key).cast("string").alias("key"), added.alias("added")).where("key IS NOT NULL")
        totals = before.where("part = 'total'").select("key", F.col("run_count").alias("had"), F.col("run_sum").alias("sum"))
        traced = running.running_totals(news, ["key"], ["arrival_ts", "msg_offset"], running.second_bucket("arrival_ts"), "added")
        traced = traced.join(totals, "key", "left").select(
            "msg_offset", "key", *[(F.col(run) + F.coalesce(had, F.lit(0))).cast("bigint").alias(run)
                                   for run, had in (("run_count", "had"), ("run_sum", "sum"))], F.lit("trace").alias("part"))
        names = ["msg_offset", F.col("key").alias(key), F.col("run_count").alias("trx_no"), *([F.col("run_sum")] if value else [])]
        traced = traced.withColumn("value", F.to_json(F.struct(F.lit(type_label).alias("type"), *names)))
        grown = totals.unionByName(news.groupBy("key").agg(F.count("*").alias("had"), F.sum("added").alias("sum"))).groupBy("key").agg(
            F.sum("had").alias("run_count"), F.sum("sum").alias("run_sum")).withColumn("part", F.lit("total"))
        return traced.unionByName(grown, allowMissingColumns=True)

    return run_carried(rows, out, TRACE, step, trigger=trigger)


def read_trace(spark: SparkSession, out: str) -> DataFrame:
    """The published trace; ``value`` is the message."""
    return read_part(spark, out, TRACE, "trace")


# --------------------------------------------------------------------------- archive by size

ARCHIVE = ("msg_offset bigint, arrival_ts timestamp, value string, size bigint, before bigint, part string, "
           "kafka_partition int, file_no bigint")


def run_archive(raw: DataFrame, out: str, max_bytes: int = 65_536, trigger: dict | None = None):
    """Archive each partition of a topic in arrival order, a new file whenever ``max_bytes`` are reached.

    A file is written when the first message of the next one has arrived, or the feed has ended.
    """
    def step(news: DataFrame, before: DataFrame, ended: bool) -> DataFrame:
        held = before.where("part = 'open'")
        sized = news.select("msg_offset", "arrival_ts", "value", "kafka_partition",
                            F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("size"))
        had = held.groupBy("kafka_partition").agg(F.max(F.col("before") + F.col("size")).alias("had"))
        placed = running.running_totals(sized, ["kafka_partition"], ["arrival_ts", "msg_offset"],
                                        running.second_bucket("arrival_ts"), "size").join(had, "kafka_partition", "left")
        placed = placed.withColumn("before", F.col("run_sum") - F.col("size") + F.coalesce("had", F.lit(0))).withColumn(
            "file_no", F.floor(F.col("before") / max_bytes)).drop("run_count", "run_sum", "had")
        rows = held.drop("part").unionByName(placed)
        last = rows.groupBy("kafka_partition").agg(F.max("file_no").alias("last"))
        part = F.when(F.lit(not ended) & (F.col("file_no") == F.col("last")), "open").otherwise("file")
        return rows.join(last, "kafka_partition").withColumn("part", part).drop("last").repartition(
            "kafka_partition", "file_no").sortWithinPartitions("part", "kafka_partition", "file_no", "arrival_ts", "msg_offset")

    return run_carried(raw, out, ARCHIVE, step, ["kafka_partition", "file_no"], trigger)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """Archived messages; filters on ``kafka_partition`` and ``file_no`` choose the files to read."""
    return read_part(spark, out, ARCHIVE, "file")


def archive_manifest(spark: SparkSession, out: str) -> DataFrame:
    """One row for each archived file: its messages, their bytes, and its first and last message."""
    order = F.struct("arrival_ts", "msg_offset")
    return read_archive(spark, out).groupBy("kafka_partition", "file_no").agg(
        F.count("*").alias("messages"), F.sum("size").alias("bytes"),
        F.min(order)["msg_offset"].alias("first_offset"), F.max(order)["msg_offset"].alias("last_offset"))


# --------------------------------------------------------------------------- card spending from a relayed topic

SPENDING = ("cc_id string, fx string, payments bigint, spent decimal(18,2), repeats bigint, kafka_partition int, block bigint, "
            "seen bigint, part string")
#: Offsets of a partition whose delivery one number records, a bit for each.
BLOCK_BITS = 6


def run_card_spending(relayed: DataFrame, out: str, trigger: dict | None = None):
    """Count and add up each card's payments from a topic that may deliver messages more than once.

    ``relayed`` has ``kafka_partition``, ``partition_offset``, ``arrival_ts`` and ``value``. The position
    alone identifies a message. Delivered positions are carried as bits, so repeats are known after any number of restarts.
    """
    trx = ingest.payments(relayed.withColumn("msg_offset", message_id(F.col("kafka_partition"), F.col("partition_offset")))).select(
        "msg_offset", "cc_id", "fx", "amount_orig")
    low = (1 << OFFSET_BITS) - 1

    def step(news: DataFrame, before: DataFrame, ended: bool) -> DataFrame:
        known = before.where("part = 'seen'").select("kafka_partition", "block", "seen")
        offset = F.col("msg_offset").bitwiseAND(low)
        copies = news.groupBy("msg_offset").agg(F.first(F.struct("cc_id", "fx", "amount_orig")).alias("trx"), F.count("*").alias("n")).select(
            "trx.*", "n", F.shiftright("msg_offset", OFFSET_BITS).cast("int").alias("kafka_partition"),
            F.shiftright(offset, BLOCK_BITS).alias("block"),
            F.expr(f"shiftleft(1L, cast(msg_offset & {(1 << BLOCK_BITS) - 1} AS int))").alias("bit"))
        found = copies.join(known, ["kafka_partition", "block"], "left").withColumn(
            "new", (F.coalesce("seen", F.lit(0)).bitwiseAND(F.col("bit")) == 0).cast("bigint"))
        sums = found.select("cc_id", "fx", F.col("new").alias("payments"), (F.col("new") * F.col("amount_orig")).alias("spent"),
                            (F.col("n") - F.col("new")).alias("repeats"))
        total = before.where("part = 'total'").select(*sums.columns).unionByName(sums).groupBy("cc_id", "fx").agg(
            F.sum("payments").alias("payments"), F.sum("spent").cast("decimal(18,2)").alias("spent"), F.sum("repeats").alias("repeats"))
        seen = known.unionByName(copies.select("kafka_partition", "block", F.col("bit").alias("seen"))).groupBy(
            "kafka_partition", "block").agg(F.bit_or("seen").alias("seen"))
        return total.withColumn("part", F.lit("total")).unionByName(seen.withColumn("part", F.lit("seen")), allowMissingColumns=True)

    return run_carried(trx, out, SPENDING, step, trigger=trigger)


def read_card_spending(spark: SparkSession, out: str) -> DataFrame:
    """Each card's payments, spending and repeated deliveries so far."""
    totals = read_part(spark, out, SPENDING, "total", last=True)
    return totals.select("cc_id", "fx", "payments", "spent", "repeats")
