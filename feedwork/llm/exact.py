"""Exact duplicates through an extendible-hash index kept in shared files.

The index holds one entry per distinct text: its SHA-256 digest, how many
documents carry it and which of them stays. The leading digest bits choose an
entry's bucket. A directory of ``2 ** DEPTH`` cells says which bucket a cell
belongs to: a bucket with too many entries splits in two, as often as needed, by
taking one more bit into account. Buckets are therefore contiguous key ranges,
and each owner task takes a range of them, chains the entries that fall into one
bucket and compares their digests byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwork.llm.words import BLANK
from feedwork.operators.joins import spread_join
from feedwork.sources.staging import stage

#: Digest bits that the directory can use; it has ``2 ** DEPTH`` cells at most.
DEPTH = 16
#: Entries from which on a bucket splits.
BUCKET_ENTRIES = 100_000
#: Parts into which copies of one text are counted before their counts meet.
PARTS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its blanks, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANK + "+", ""), 256))


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``(cell, bucket)``: the first cell of the bucket that each cell of ``entries`` belongs to.

    A bucket of level ``n`` covers the cells that share ``n`` leading bits. Each
    cell gets the shallowest bucket that isn't overfull, or its own at the last level.
    """
    levels = entries.groupBy("cell").agg(F.count("*").alias("n")).select(
        "cell", "n", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("level")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(cell, {DEPTH} - level), {DEPTH} - level)"))
    filled = F.sum("n").over(Window.partitionBy("level", "bucket"))
    return (levels.withColumn("filled", filled)
            .where((F.col("filled") <= bucket_entries) | (F.col("level") == DEPTH))
            .groupBy("cell").agg(F.min_by("bucket", "level").alias("bucket")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For every row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when they are once all blanks are removed; null is empty. Of
    equal texts the longest original stays, then the smallest id; a null id stays
    only where no other is there. Rows that repeat an id get the same verdict.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256, bucket``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n_chars"),
                             text_digest(text).alias("digest")), "text_digests")
    best = F.min(F.struct((-F.col("n_chars")).alias("rank"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    parts = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")).agg(
        best.alias("best"), F.count("*").alias("n"))
    parts = stage(parts.withColumn("cell", F.conv(F.hex(F.substring("digest", 1, DEPTH // 8)), 16, 10).cast("int")),
                  "hash_entries")
    directory = bucket_directory(parts, bucket_entries)
    owned = parts.join(F.broadcast(directory), "cell").repartitionByRange("bucket", "digest")
    index = owned.groupBy("bucket", "digest").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    index = stage(index.select("digest", "bucket", F.col("best.doc_id").alias("keep_id"), "group_size"), "hash_index")
    return spread_join(rows, index, "digest", "doc_id", PARTS).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "bucket")


def keep_rows(docs: DataFrame, kept_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in the one column of ``kept_ids``; null matches null.

    The ids are the hashed side of the join, so that whole texts are shuffled once but never sorted.
    """
    ids = kept_ids.toDF("kept_id")
    return docs.join(ids.hint("shuffle_hash"), docs[id_col].eqNullSafe(ids["kept_id"]), "left_semi")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged.

    Of rows that repeat both id and text any one stays. An id that comes with several
    texts is judged by each of them.
    """
    verdicts = exact_duplicates(docs, id_col, text_col)
    ids = stage(verdicts.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept")).where("kept"), "kept_ids")
    once = keep_rows(docs, ids.where("n = 1").select("doc_id"), id_col)
    if ids.where("n > 1").isEmpty():
        return once
    repeated = keep_rows(docs, ids.where("n > 1").select("doc_id"), id_col).select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest"))
    return once.unionByName(repeated.dropDuplicates(["id", "digest"]).join(
        kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi").select("row.*"))
