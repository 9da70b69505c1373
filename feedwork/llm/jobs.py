"""The corpus jobs: each applies one operator to its whole landed table.

Tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url). Classifiers learn from a fixed part of the
labels only, and their results say which documents were held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.llm import divergence, exact, mixing, nearcopies, packing, passages, personal, quality, quality_rules, \
    shards, toxicity, urls
from feedwork.session import run_dir
from feedwork.sources.landed import load


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer's vocabulary in ``folder``, or else in that named by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_remainder(parts: int) -> Column:
    """A fixed deal of documents into ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact.exact_duplicates(load(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the component that links of similarity 0.85 or more put it in."""
    return nearcopies.near_duplicates(load(spark, base_dir, "documents"), percent=85)


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts and histogram divergences of every document, with a verdict."""
    return quality_rules.quality_verdicts(load(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to their target weights takes."""
    schedule = mixing.mixing_schedule(load(spark, base_dir, "documents"))
    return schedule.groupBy("doc_id", "place", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("place")


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels that the toxicity classifier may learn from."""
    return load(spark, base_dir, "labels").where(id_remainder(5) != 0)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = load(spark, base_dir, "documents")
    return _scored(docs, toxicity.toxicity(docs, toxicity_labels(spark, base_dir)), id_remainder(5) == 0)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learned quality of every document."""
    docs = load(spark, base_dir, "documents")
    labels = load(spark, base_dir, "labels").where(id_remainder(3) != 1)
    return _scored(docs, quality.quality(docs, labels), id_remainder(3) == 1)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; the counts and the digest cover full formats only."""
    found = personal.personal_spans(load(spark, base_dir, "documents"))
    kinds = F.transform("full", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}")
              for k, kind in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal.span_list(F.col("full")), 256).alias("base_sha256"),
                        personal.span_list(F.concat("full", "added")).alias("spans"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page's address is allowed, and by which rule."""
    return urls.judge_urls(load(spark, base_dir, "pages"))


def token_shards(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """All documents written as token shards in training order; where every sequence went."""
    path = out or os.path.join(run_dir(spark, "token_shards"), "shards")
    return shards.write_shards(load(spark, base_dir, "documents"), path, vocabulary_file())


def packed_sequences(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """All documents written as sequences, in a bucket for each length; every piece with its place and a checksum of its ids."""
    packed = packing.pack_documents(load(spark, base_dir, "documents"), vocabulary_file())
    pieces = packing.write_buckets(packed, out or os.path.join(run_dir(spark, "packed_sequences"), "buckets"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the words of each source are from the other sources of its language, and which terms set it apart."""
    return divergence.source_divergence(load(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left once passages that occur more than once are removed."""
    cut = passages.remove_repeated_passages(load(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
