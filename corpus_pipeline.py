"""From raw documents to packed training sequences.

Each stage works on all that its predecessor kept, and its result is written
before the next one starts. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwork.llm import exact, jobs, mixing, nearcopies, packing, toxicity
from feedwork.sources.landed import load
from feedwork.sources.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones among them, doesn't reject."""
    return docs.where(toxicity.toxicity(docs, jobs.toxicity_labels(spark, base_dir)) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return nearcopies.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in training order, sources repeated or cut to their target weights."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return packing.pack_documents(docs, jobs.vocabulary_file())


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the landed ``documents``; the packed sequences."""
    docs = load(spark, base_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
