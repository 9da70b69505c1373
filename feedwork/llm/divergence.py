"""How far the words of each source are from those of the other sources of its language.

Texts are factored into chunks between blanks. Workers count the chunks of their
documents, every chunk that occurs anywhere is taken apart into terms once, and the
terms are joined back to the counts of the chunk.

Whether a term occurs in enough documents follows from the chunks in most cases: a
source has at least as many documents with the term as with the chunk that most
of them hold, and at most as many as all chunks with the term add up to. Documents are
told apart only for terms between these bounds, which are rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwork.llm.words import slices, split_words
from feedwork.sources.staging import stage

#: Letters of a term: everything but ASCII characters that are no letters.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that a term must occur in, and how many terms of each source are listed.
LEAST_DOCS, TOP_TERMS = 10, 10
#: Text bytes whose chunks are counted together; more makes fewer rows and needs more memory.
COUNTED_BYTES = 16 << 20
#: Cells of the term and source table that are compared at once.
CELLS = 1 << 20


def _counter(least_docs: int):
    """Counts the chunks of each language and source; the documents are named where they are fewer than ``least_docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start, stop in slices(batch["text"], COUNTED_BYTES):
                part = batch.slice(start, stop - start)
                held.append(part)
                size += pc.sum(pc.binary_length(part["text"])).as_py() or 0
                if size >= COUNTED_BYTES:
                    yield counted(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                    held, size = [], 0
        if sum(map(len, held)):
            yield counted(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    def counted(rows: pa.RecordBatch) -> pa.RecordBatch:
        words, bounds = split_words(rows["text"])
        words = words.dictionary_encode()
        n_words = max(1, len(words.dictionary))
        lang, source = rows["lang"].dictionary_encode().indices.to_numpy().astype(np.int64), rows["source_id"].to_numpy()
        # Documents by language and source, so that each chunk's documents of one source stand together.
        order = np.lexsort((source, lang))
        rank = np.empty(len(rows), np.int64)
        rank[order] = np.arange(len(rows))
        pairs, n = np.unique(np.repeat(lang * n_words * len(rows) + rank, np.diff(bounds)) + words.indices.to_numpy().astype(np.int64) * len(rows),
                             return_counts=True)
        place, row = np.divmod(pairs, max(1, len(rows)))
        row, word = order[row], place % n_words
        source = source[row]
        chunk = np.diff(place, prepend=-1) != 0
        share = np.flatnonzero(chunk | (np.diff(source, prepend=0) != 0))
        first = np.flatnonzero(chunk)
        docs = np.diff(first, append=len(row))
        few = docs < least_docs

        def lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))
        ends = np.append(np.searchsorted(share, first[1:]), len(share)) if len(first) else first
        return pa.record_batch({
            "lang": rows["lang"].take(pa.array(row[first])), "chunk": words.dictionary.take(pa.array(word[first])),
            "docs": pa.array(docs, pa.int64()), "sources": lists(ends, source[share]),
            "counts": lists(ends, np.add.reduceat(n, share) if len(share) else n),
            "rows": lists(np.cumsum(docs * few), rows["row"].to_numpy()[row[np.repeat(few, docs)]])})
    return count


def terms_of(chunk: Column) -> Column:
    """All terms of a chunk in order; only A to Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(chunk, upper, upper.lower()), F.lit(TERM), F.lit(0))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                least_docs: int = LEAST_DOCS) -> DataFrame:
    """``(lang, source_id, term, count)`` of all terms that at least ``least_docs`` documents of the language hold."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), filled(lang_col).alias("lang"),
                        source_id(filled(source_col)).alias("source_id"), filled(text_col).alias("text"))
    chunks = stage(texts.mapInArrow(_counter(least_docs), "lang string, chunk string, docs bigint, sources array<bigint>, "
                                    "counts array<bigint>, rows array<bigint>"), "chunk_counts", "zstd")
    known = chunks.select("chunk", "lang", "docs").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
    found = stage(known.groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs"))
                  .select("chunk", "langs", F.explode(terms_of(F.col("chunk"))).alias("term"))
                  .select("chunk", "term", F.inline("langs")), "chunk_terms", "zstd")

    bounds = stage(found.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most"))
                   .where(F.col("most") >= least_docs), "term_bounds", "zstd")
    where = found.join(bounds.where(F.col("least") < least_docs), ["lang", "term"]).select("lang", "term", "chunk")
    told = (chunks.where(F.size("rows") > 0).select("lang", "chunk", "rows").join(where, ["lang", "chunk"])
            .select("lang", "term", F.explode("rows").alias("row")).distinct()
            .groupBy("lang", "term").agg(F.count("*").alias("least")).where(F.col("least") >= least_docs))
    kept = bounds.where(F.col("least") >= least_docs).select("lang", "term").unionByName(told.select("lang", "term"))
    kept = stage(found.join(kept, ["lang", "term"]).select("lang", "chunk", "term"), "kept_terms", "zstd")
    return (chunks.select("lang", "chunk", "sources", "counts").join(kept, ["lang", "chunk"])
            .select("lang", "term", F.inline(F.arrays_zip("sources", "counts")))
            .groupBy("lang", F.col("sources").alias("source_id"), "term").agg(F.sum("counts").alias("count")))


def filled(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def source_id(source: Column) -> Column:
    """A 64-bit number for each source, which is shorter than most names."""
    return F.xxhash64(source)


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of ``total`` occurrences in parts of a billion, smoothed by two for each of all ``terms``."""
    return F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)"),
                           (total + 2 * terms).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """The squared difference of two shares by their sum, as a whole number."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the distances of every two sources over the terms of each language."""
    for batch in batches:
        sums: dict[str, np.ndarray] = {}
        for lang, unseen, places, shares in zip(*(batch[c].to_pylist() for c in ("lang", "unseen", "places", "shares"))):
            sums.setdefault(lang, []).append((unseen, places, shares))
        for lang, terms in sums.items():
            unseen = np.array(terms[0][0], np.int64)
            total = np.zeros((len(unseen), len(unseen)), np.int64)
            step = max(1, CELLS // len(unseen))
            for start in range(0, len(terms), step):
                p = np.tile(unseen, (len(terms[start:start + step]), 1))
                for row, (_, places, shares) in zip(p, terms[start:start + step]):
                    row[places] = shares
                for i in range(len(unseen)):
                    q = p[:, i:i + 1]
                    total[i] += ((p - q) ** 2 // (p + q)).sum(axis=0)
            yield pa.record_batch({"lang": pa.array([lang] * len(total)), "place": pa.array(range(len(total)), pa.int32()),
                                   "sums": pa.array(list(total), pa.list_(pa.int64()))})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between all sources of each language, and the terms that set each source apart.

    Every row of ``docs`` is one document. Null texts, languages and sources are
    empty ones. A source without any kept term takes part with even shares; where
    a language keeps no term, all distances are 0. An empty table has no result.
    Returns ``lang, source, part, item, value, rank``: ``part`` is ``pair`` for the
    distance to the other source ``item``, and ``term`` for the distance of the term
    ``item`` from its share in the whole language, for the ``top_terms`` terms that the
    source uses most beyond it. The greatest value has rank 1.
    """
    counts = stage(term_counts(docs, lang_col, source_col, text_col, least_docs), "term_counts", "zstd")
    groups = docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source")).distinct().withColumn(
        "source_id", source_id(F.col("source")))
    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = groups.select("lang").distinct().join(whole.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")), "lang", "left")
    groups = groups.join(counts.groupBy("lang", "source_id").agg(F.sum("count").alias("total")), ["lang", "source_id"], "left").join(
        langs, "lang").fillna(0)
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = stage(groups.withColumn("place", F.row_number().over(by_name) - 1).withColumn(
        "unseen", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "source_totals")
    shares = stage(counts.join(groups, ["lang", "source_id"]).select(
        "lang", "source", "term", "count", "place", share(F.col("count"), F.col("total"), F.col("terms")).alias("p")),
        "term_shares", "zstd")

    unseen = groups.groupBy("lang").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "unseen"))), lambda g: g["unseen"]).alias("unseen"))
    table = shares.groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
    sums = (table.join(unseen, "lang").select("lang", "unseen", "places", "shares")
            .mapInArrow(_pair_sums, "lang string, place int, sums array<bigint>")
            .select("lang", "place", F.posexplode("sums").alias("other", "value"))
            .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "place", "source")
    others = names.toDF("lang", "other", "item")
    pairs = names.join(others, "lang").where("place != other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    typical = whole.join(langs, "lang").select("lang", "term", share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"))
    above = shares.join(typical, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
