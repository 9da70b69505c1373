"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles. One permutation shuffles the
shingles' hash values; a second one, circularly shifted by 0, 1, 2, ... places,
gives all signature coordinates from the same shuffled values. Rows of equal
sets form one class. The signature is cut into bands, and classes that agree in
a whole band are candidates, which are confirmed on their full sets.

Groups of many similar documents are never expanded into all pairs:

* A shingle that no other candidate has cannot be shared, so it bounds the
  similarity a document can reach. Most loosely edited copies drop out here.
* In each band bucket one class leads, and the others are compared with it.
* Candidates that these links leave apart are compared only where one of the
  rarest shingles of both agrees, as similar sets must, and where what follows
  it in both sets could still make them similar. Of two similar sets, what follows
  it in the smaller one would do for a set of its own size too. Texts from one template
  that differ in more than that never meet, however many there are.

With ``BANDS`` bands of ``ROWS`` coordinates, a pair with a similarity of 0.80
stays without a common band in about 3 of 100,000 cases, one with 0.85 in fewer
than one of a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwork.llm.exact import keep_rows
from feedwork.llm.words import hash_words, mix32, slices, split_words
from feedwork.operators.graph import connected_components
from feedwork.operators.joins import spread_join
from feedwork.sources.staging import stage

#: Words of a shingle, and the least similarity of a link in hundredths unless another is asked for.
SHINGLE, PERCENT = 5, 80
BANDS, ROWS = 20, 4
#: Keys of the two permutations.
FIRST, SECOND = 0x2545F491, 0x6C62272E
#: Shingles whose coordinates are computed together, so that they stay in the processor's cache.
BLOCK = 1 << 14


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of fewer words than ``size``, one hash of them all."""
    words, bounds = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = (rolled ^ hashes[k:k + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= size:
            sets.append(np.unique(rolled[start:stop - size + 1]))
        else:
            short = hashes[start:stop].tobytes()
            sets.append(np.array([xxhash.xxh3_64_intdigest(short)] if short else [], np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS * ROWS`` MinHash coordinates of each non-empty set, one row each."""
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    first = 0
    while first < len(sets):
        last, n = first + 1, len(sets[first])
        while last < len(sets) and n + len(sets[last]) <= BLOCK:
            n, last = n + len(sets[last]), last + 1
        starts = np.cumsum([0, *(len(s) for s in sets[first:last - 1])])
        shuffled = mix32((np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32), FIRST)
        for shift in range(BANDS * ROWS):
            out[first:last, shift] = np.minimum.reduceat(mix32(shuffled, SECOND + shift), starts)
        first = last
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            sets = shingle_sets(batch["text"][start:stop])
            filled = np.flatnonzero([len(s) > 0 for s in sets])
            bands = [None] * len(sets)
            marks = signatures([sets[i] for i in filled]).reshape(len(filled), BANDS, ROWS)
            for i, mark in zip(filled, marks):
                bands[i] = [xxhash.xxh3_64_intdigest(m.tobytes(), seed=b) >> 1 for b, m in enumerate(mark)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"][start:stop], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"][start:stop])]
            yield pa.record_batch({"doc_id": batch["doc_id"][start:stop], "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _may_link(n: Column, common: Column, m: Column, shared: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles, at most ``common`` and ``shared`` of them in others, can be similar."""
    most = F.least(common, shared)
    return 100 * most >= percent * (n + m - most)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    a, b = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    met = pairs.select("a", "b").distinct().join(a, "a").join(b, "b").select(
        "a", "b", (F.size("a_set") + F.size("b_set")).alias("total"),
        F.size(F.array_intersect("a_set", "b_set")).alias("both"))
    return met.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The component of similar documents that each row of ``docs`` belongs to.

    Documents link when their shingle sets have a Jaccard similarity of ``percent``
    hundredths or more. Only A to Z are lower-cased. Texts without words link with nothing, and
    so do rows without an id, whose ``component_id`` is null. Rows that repeat an
    id with one text are one document.
    Returns ``doc_id, n_shingles, component_id, kept``; ``component_id`` is the
    smallest id that links lead to, and only that document is ``kept``.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stage(texts.mapInArrow(_signed, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"),
                   "signatures")
    classes = stage(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.min("n_shingles").alias("n"), F.min("bands").alias("bands")), "classes")

    # Classes that share a band with another one, and how many of their shingles others have too.
    members = classes.where("doc IS NOT NULL").select("doc", "n", F.explode("bands").alias("bucket"))
    mates = stage(members.join(members.groupBy("bucket").count().where("count > 1"), "bucket"), "band_mates")
    sets = stage(keep_rows(texts, mates.select("doc").distinct()).mapInArrow(
        _listed, "doc bigint, shingles array<bigint>"), "shingle_sets")
    spread = sets.select("doc", F.explode("shingles").alias("shingle"))
    held = stage(spread.groupBy("shingle").agg(F.count("*").alias("n_sets"), F.min("doc").alias("doc")), "shingle_counts")
    alone = held.where("n_sets = 1").groupBy("doc").agg(F.count("*").alias("alone"))
    rank = mates.groupBy("doc").agg(F.sum("count").alias("met")).join(alone, "doc", "left").select(
        "doc", "met", F.coalesce("alone", F.lit(0)).alias("alone"))
    mates = stage(mates.join(rank, "doc").select("bucket", "doc", "n", "met", (F.col("n") - F.col("alone")).alias("common"))
                  .where(100 * F.col("common") >= percent * F.col("n")), "band_mates")

    # Everyone against the leader of the bucket, the class with most of its shingles in others.
    leaders = mates.groupBy("bucket").agg(F.max(F.struct(
        (F.col("common") / F.col("n")).alias("share"), "met", "doc", "n", "common")).alias("top")).select(
        "bucket", F.col("top.doc").alias("lead"), F.col("top.n").alias("m"), F.col("top.common").alias("shared"))
    led = spread_join(mates, leaders, "bucket", "doc").where(
        (F.col("doc") != F.col("lead")) & _may_link(F.col("n"), F.col("common"), F.col("m"), F.col("shared"), percent))
    first = connected_components(_links(led.select(F.col("doc").alias("a"), F.col("lead").alias("b")), sets, percent), "a", "b")

    # Classes that are still apart, by the rarest shingles that similar sets must share.
    members = mates.select("doc", "n").distinct().join(first.toDF("doc", "group"), "doc", "left").withColumn(
        "group", F.coalesce("group", "doc"))
    members = spread_join(members, members.groupBy("group").agg(F.count("*").alias("size")), "group", "doc")
    place = F.row_number().over(Window.partitionBy("doc").orderBy("n_sets", "shingle"))
    rare = stage(spread.join(members, "doc").join(held.drop("doc"), "shingle").select(
        "shingle", "doc", "n", "group", "size", "n_sets", (F.col("n") - place + 1).alias("left")).where(
        (F.col("n_sets") > 1) & (100 * F.col("left") >= percent * F.col("n"))).drop("n_sets").withColumn(
        "enough", (100 + percent) * F.col("left") >= 2 * percent * F.col("n")), "rare_shingles")
    main = rare.groupBy("shingle").agg(F.max(F.struct("size", "group"))["group"].alias("main"))
    apart = spread_join(rare, main, "shingle", "doc").where(
        "group != main").select("shingle", F.col("doc").alias("a"), F.col("n").alias("m"), F.col("group").alias("a_group"),
                                F.col("left").alias("a_left"), F.col("enough").alias("a_enough"))
    near = apart.where("a_enough").join(rare, "shingle").unionByName(
        apart.where("NOT a_enough").join(rare.where("enough"), "shingle")).where(
        (F.col("a_group") != F.col("group")) & _may_link(F.col("m"), F.col("a_left"), F.col("n"), F.col("left"), percent))
    second = _links(near.select(F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")), sets, percent)

    found = connected_components(first.toDF("a", "b").unionByName(second), "a", "b").toDF("doc", "component")
    labels = classes.join(found, "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    return spread_join(signed.where("n_shingles > 0"), labels, "set_key", "doc_id").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")).unionByName(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component of similar ones, all columns unchanged."""
    return keep_rows(docs, near_duplicates(docs, id_col, text_col, percent).where("kept").select("doc_id"), id_col)
