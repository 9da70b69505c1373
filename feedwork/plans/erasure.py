"""Erasure of card numbers from every table that holds them, with proof that nothing else was lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.plans.payments import payment_rows
from feedwork.session import run_database
from feedwork.sources import warehouse
from feedwork.sources.landed import load
from feedwork.sources.staging import stage

#: The form of a card number.
CARD_NUMBER = "[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}"

#: Each table's key and the text that may hold card numbers.
TEXTS = {"payment_feed": ("msg_offset", "value"), "ticket_lines": ("line_id", "line"), "chargebacks": ("case_id", "reason")}

#: Rows of a table before the erasure, those removed, and those after it.
COUNTS = ("landed", "erased", "kept")


def numbers_in(text: Column) -> Column:
    """All card numbers anywhere in ``text``, those that overlap included."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?=({CARD_NUMBER}))"), F.lit(1)))


def holding(rows: DataFrame, key: str, text: str, numbers: DataFrame) -> DataFrame:
    """The keys of rows whose text contains one of ``numbers`` (column ``number``)."""
    found = rows.select(key, F.explode(numbers_in(F.col(text))).alias("number"))
    return found.join(numbers, "number", "left_semi").select(key).distinct()


def erase_cards(tables: dict[str, DataFrame], numbers: DataFrame, database: str) -> DataFrame:
    """Store ``tables`` in ``database`` without the rows that hold ``numbers``; one row of counts for each table.

    Chargebacks of an erased payment go too. Each table appears under its name only when it is complete. The
    stored tables are searched again, and the job fails if they hold a number or lack any other row.
    """
    counts, erased = [], {}
    for name, (key, text) in TEXTS.items():
        rows = tables[name]
        keys = holding(rows, key, text, numbers)
        if name == "chargebacks":
            keys = keys.union(rows.join(erased["payment_feed"], "msg_offset", "left_semi").select(key)).distinct()
        erased[name] = stage(keys, f"erased_{name}")
        kept = warehouse.store_build(rows.join(erased[name], key, "left_anti").select(*rows.columns), f"{database}.{name}")
        if not holding(kept, key, text, numbers).isEmpty():
            raise RuntimeError(f"{database}.{name} still holds card numbers to erase")
        gone = rows.join(erased[name], key, "left_semi")
        counts += [table.agg(*[(F.count("*") if column == what else F.lit(0)).alias(column) for column in COUNTS]).withColumn(
            "feed", F.lit(name)) for what, table in zip(COUNTS, (rows, gone, kept))]
    report = stage(reduce(DataFrame.union, counts).groupBy("feed").agg(*[F.sum(c).alias(c) for c in COUNTS]), "erasure_report")
    if not report.where("landed <> erased + kept").isEmpty():
        raise RuntimeError("rows were lost that hold no card number to erase")
    return report


def requested_numbers(trx: DataFrame, ending: str = "7") -> DataFrame:
    """The numbers to erase: without a register of requests, those of paying cards that end in ``ending``."""
    return trx.where(F.col("cc_id").rlike(f"^{CARD_NUMBER}$") & F.col("cc_id").endswith(ending)).select(
        F.col("cc_id").alias("number")).distinct()


def card_data_erasure(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Payments, tickets and disputes stored without the cards whose data is to be erased, and the rows counted."""
    numbers = stage(requested_numbers(payment_rows(spark, base_dir)), "erasure_requests")
    return erase_cards({name: load(spark, base_dir, name) for name in TEXTS}, numbers,
                       database or run_database(spark, "erasure")[0])
