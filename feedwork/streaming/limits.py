"""Card payments approved or declined as they arrive, by what the card has spent on the day.

Each decision depends on the one before, so the payments of a card, currency and day are decided in order, row by
row, by one task that holds a batch of rows at a time. The published decisions are also the job's memory: a
card's spending and the messages seen so far are read from those of earlier batches. A batch that is
repeated after a failure reads the same decisions and replaces its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators import ingest
from feedwork.operators.dedup import first_copies
from feedwork.streaming import keyed

KEYS = ["cc_id", "fx", "day"]
DECIDED = "msg_offset bigint, cc_id string, fx string, day bigint, arrived bigint, digest binary, cents bigint, spent bigint, approved boolean"
DAY_MICROS = 86_400_000_000


def decide(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Decide payments that come by key and in arrival order; ``spent`` holds the key's earlier spending on input."""
    key, spent = None, 0
    for rows in batches:
        before, approved = [], []
        for *this, cents, carried in rows[[*KEYS, "cents", "spent"]].itertuples(index=False, name=None):
            if this != key:
                key, spent = this, carried
            before.append(spent)
            approved.append(cents <= 0 or spent + cents <= limit)
            spent += cents if approved[-1] else 0
        yield rows.assign(spent=before, approved=approved)


def run_card_limits(raw: DataFrame, out: str, limit: Decimal | str = "500.00", trigger: dict | None = None):
    """Publish each payment of the topic ``raw`` once to ``topic=approved`` or ``topic=declined`` under ``out``.

    A payment is approved when it is a refund or keeps the card's approved spending in that currency and UTC day of arrival
    within ``limit``. Byte-identical messages are one payment, the first. Batches must come in arrival order.
    """
    cents_limit, table = int(Decimal(limit) * 100), os.path.join(out, "decisions")
    arrived = F.unix_micros("arrival_ts")
    trx = ingest.payments(raw, keep_payload=True).select(
        "msg_offset", "cc_id", "fx", F.floor(arrived / DAY_MICROS).alias("day"), arrived.alias("arrived"),
        F.unhex(F.sha2("payload", 256)).alias("digest"), (F.col("amount_orig") * 100).cast("bigint").alias("cents"))

    def decide_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            earlier = keyed.read_batches(batch.sparkSession, table, f"{DECIDED}, batch_id int")
            new = first_copies(batch, ["digest"], ["arrived", "msg_offset"]).drop("copies").withColumn("spent", F.lit(0).cast("bigint"))
            if earlier is not None:
                earlier = earlier.where(F.col("batch_id") < batch_id)
                first_day = batch.agg(F.min("day")).first()[0]
                after = F.col("spent") + F.when(F.col("approved"), F.col("cents")).otherwise(0)
                carried = earlier.where(F.col("day") >= F.lit(first_day)).groupBy(*KEYS).agg(
                    F.max_by(after, F.struct("arrived", "msg_offset")).alias("carried"))
                new = new.join(earlier.select("digest"), "digest", "left_anti").join(carried, KEYS, "left").withColumn(
                    "spent", F.coalesce("carried", "spent"))
            ordered = new.withColumn("approved", F.lit(False)).select(*[c.split()[0] for c in DECIDED.split(", ")]).repartition(
                *KEYS).sortWithinPartitions(*KEYS, "arrived", "msg_offset")
            decided = ordered.mapInPandas(lambda rows: decide(rows, cents_limit), DECIDED)
            keyed.write_batch(decided.withColumn("topic", F.when(F.col("approved"), "approved").otherwise("declined")),
                              table, batch_id, ["topic"])
        finally:
            batch.unpersist()

    return (trx.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint")).foreachBatch(decide_batch)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every published decision, with its ``topic`` and what the card had spent before."""
    rows = keyed.read_inserted(spark, os.path.join(out, "decisions"), f"{DECIDED}, topic string")
    money = {name: (F.col(cents) / F.lit(100)).cast("decimal(18,2)").alias(name) for name, cents in
             (("amount_orig", "cents"), ("spent_before", "spent"))}
    return rows.select("msg_offset", "cc_id", "fx", money["amount_orig"], money["spent_before"], "approved", "topic")
