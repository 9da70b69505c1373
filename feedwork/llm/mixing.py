"""Mixing sources to target weights by weighted fair queueing.

Each source sends its shuffled documents one after another, again from the start
once all were sent. A document's virtual finish time is the number of words its
source has sent with it, divided by the source's target. Ordering all documents
by that time interleaves the sources in proportion to their targets, and since
the targets add up to the budget, the budget is spent at virtual time 1. What is
being sent at that moment is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwork.llm.words import BLANK, WORD
from feedwork.operators.joins import spread_join
from feedwork.sources.staging import stage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Budget in hundredths of all words, and how often a document may be sent.
BUDGET_PERCENT, PASSES = 150, 2
#: Leading bits of the shuffle key by which a source is cut into pieces for its running total.
PIECE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget_percent: int = BUDGET_PERCENT,
                   passes: int = PASSES) -> DataFrame:
    """``(source, source_size, target)`` from the ``(source, source_size)`` of each source.

    Sources share the budget by weight. None gets more than ``passes`` times its
    size: sources are filled up in the order in which they reach that bound, and
    what is left of the budget is shared by the rest.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    w = sizes.select("source", "source_size", (passes * F.col("source_size")).alias("most"), weight.cast("double").alias("weight"))
    by_bound = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    w = (w.withColumn("budget", F.sum("source_size").over(total) * budget_percent / 100)
         .withColumn("left", F.col("budget") - F.sum("most").over(by_bound) + F.col("most"))
         .withColumn("sharing", F.sum("weight").over(total) - F.sum("weight").over(by_bound) + F.col("weight"))
         .withColumn("level", F.col("left") / F.col("sharing"))
         .withColumn("full", F.col("most") <= F.col("level") * F.col("weight")))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), -F.col("level")))).over(total)["col2"]
    return w.select("source", "source_size",
                    F.when(F.col("full"), F.col("most").cast("double")).otherwise(-level * F.col("weight")).alias("target"))


def mixing_schedule(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", weights: Sequence[int] = WEIGHTS, budget_percent: int = BUDGET_PERCENT,
                    passes: int = PASSES) -> DataFrame:
    """Every document and pass in sending order, with the words the mix takes of it (0 after the budget's end).

    Null texts and texts without words have size 0; documents without a source
    form a source of their own. Of rows that are equal in id and size, either may
    come first; ``place`` tells them apart. Returns ``doc_id, place, size, source_size, target, pass, finish, taken``.
    """
    rows = stage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size"),
                             F.xxhash64(F.lit(seed), F.col(id_col)).alias("turn")), "mixing_sizes")
    rows = rows.withColumn("piece", F.shiftright("turn", 64 - PIECE_BITS))
    pieces = rows.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("piece")
    pieces = pieces.select(F.struct("source", "piece").alias("key"), "source",
                           (F.sum("words").over(before) - F.col("words")).alias("earlier"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_percent, passes)
    pieces = pieces.join(targets, pieces["source"].eqNullSafe(targets["source"])).select(
        "key", "earlier", "source_size", "target")
    within = Window.partitionBy("key").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = (rows.withColumn("key", F.struct("source", "piece")).join(pieces, "key")
            .withColumn("sent", F.col("earlier") + F.sum("size").over(within))
            .withColumn("place", F.row_number().over(within))
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
            .withColumn("sent", F.col("sent") + (F.col("pass") - 1) * F.col("source_size")))
    over = F.greatest(F.lit(0), F.col("sent") - F.round("target").cast("bigint"))
    return sent.select("doc_id", "place", "size", "source_size", "target", "pass",
                       F.when(F.col("target") > 0, F.col("sent") / F.col("target")).alias("finish"),
                       F.greatest(F.lit(0), F.col("size") - over).alias("taken")).orderBy("finish", "doc_id", "pass")


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: ``docs`` in sending order, repeated as often as they are sent, the last of a source cut short.

    Columns are unchanged. Documents without words cost nothing and are sent once.
    Rows that repeat an id are all sent like the first of them.
    """
    first = F.min(F.struct("finish", "size", "taken")).alias("first")
    schedule = mixing_schedule(docs, seed).where("taken > 0 OR (size = 0 AND pass = 1)").groupBy(
        F.col("doc_id").alias("sent_id"), "pass").agg(first).select("sent_id", "first.*")
    sent = docs.join(schedule.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(schedule["sent_id"]))
    words = F.regexp_extract_all(docs["text"], F.lit(BLANK + "*" + WORD), F.lit(0))
    head = F.array_join(F.slice(words, F.lit(1), schedule["taken"].cast("int")), "")
    text = F.when(schedule["taken"] < schedule["size"], head).otherwise(docs["text"])
    return sent.orderBy(schedule["finish"], docs["doc_id"]).select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
