"""Removal of long passages that occur more than once, to the byte.

A passage counts when ``LENGTH`` bytes in a row also start anywhere else, in the same
document or another. Every window of that many bytes has an anchor: among the
strings of ``CORE`` bytes in it, the one with the least hash. Windows that follow each
other mostly share their anchor and form one stretch, and equal windows have equal
anchors wherever they occur. So:

* Stretches whose anchor occurs nowhere else hold nothing that is repeated.
* All windows of equal stretches are repeated.
* Only where an anchor occurs in different surroundings, as at both ends of a shared
  passage, the windows are compared one by one, each stretch once however many documents
  have it.

Counts are combined before rows are shuffled, and no step gathers the documents
that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwork.llm.words import slices
from feedwork.sources.staging import stage

#: Bytes of a repeated passage at least, and of the strings among which its anchor is chosen.
LENGTH, CORE = 400, 209
#: Window starts that are hashed together; longer texts are cut into overlapping pieces.
BLOCK = 1 << 18
#: Base of the rolling hash, and its inverse among the 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STRETCHES = "key binary, start bigint, windows int, anchor bigint, stretch bigint"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the base and of its inverse."""
    factors = np.ones((2, 4 * BLOCK), np.uint64)
    factors[0, 1:], factors[1, 1:] = BASE, INVERSE
    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1), *np.cumprod(factors, axis=1)


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` hashes any part of ``data``."""
    byte, power, _ = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte[data] * power[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from ``start`` to ``stop``, the same wherever they occur."""
    return (sums[stop] - sums[start]) * _tables()[2][start]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _pieces(texts: pa.Array, length: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Texts in blocks of ``(row, first byte, bytes)``; neighbouring pieces of a text share ``length - 1`` bytes."""
    held, size = [], 0
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
        for start in range(0, len(data) - length + 1, BLOCK):
            piece = data[start:start + BLOCK + length - 1]
            if size + len(piece) > 2 * BLOCK:
                yield held
                held, size = [], 0
            held.append((row, start, piece))
            size += len(piece)
    if held:
        yield held


def _stretches(length: int, core: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _pieces(batch["text"], length):
                yield found(batch["key"], block)

    def found(keys: pa.Array, block: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        data = np.concatenate([piece for _, _, piece in block])
        ends = np.cumsum([len(piece) for _, _, piece in block])
        sums = rolling(data)
        at = np.arange(len(data) - core + 1)
        cores = span_hash(sums, at, at + core)
        order = (cores ^ (cores >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        anchor = _least((order & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - core + 1) & np.uint64(0xFFFFFFFF)
        # A window that runs into the next piece is none.
        whole = np.ones(len(anchor), bool)
        for end in ends[:-1]:
            whole[end - length + 1:end] = False
        change = np.flatnonzero(np.diff(np.where(whole, anchor.astype(np.int64), -1), prepend=-2, append=-2))
        first, last = change[:-1], change[1:]
        first, last = first[whole[first]], last[whole[first]]
        stop = last - 1 + length
        piece = np.searchsorted(ends, first, side="right")
        begin = np.array([start for _, start, _ in block]) - np.concatenate([[0], ends[:-1]])
        return pa.record_batch({
            "key": keys.take(pa.array(np.array([row for row, _, _ in block])[piece])),
            "start": pa.array(first + begin[piece]), "windows": pa.array(last - first, pa.int32()),
            "anchor": pa.array(cores[anchor[first].astype(np.int64)].view(np.int64)),
            "stretch": pa.array((span_hash(sums, first, stop) ^ (stop - first).astype(np.uint64)).view(np.int64))})
    return find


def _windows(length: int):
    """The hash of every window of the stretches to be ``compared``, which ``n`` places have."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = set()
            for key, number, text, compared in zip(batch["key"].to_pylist(), batch["row"].to_pylist(), batch["text"], batch["compared"]):
                if key in done:
                    continue
                done.add(key)
                data = np.frombuffer(text.as_buffer(), np.uint8)
                parts = []
                for place in compared.as_py():
                    sums = rolling(data[place["start"]:place["start"] + place["windows"] + length - 1])
                    at = np.arange(place["windows"])
                    parts.append((np.full(len(at), place["anchor"]), span_hash(sums, at, at + length).view(np.int64),
                                  np.full(len(at), place["n"]), np.full(len(at), number), at + place["start"]))
                yield pa.record_batch(list(map(np.concatenate, zip(*parts))), names=["anchor", "window", "n", "row", "start"])
    return hashed


def _without(length: int):
    """Cuts the repeated windows ``starts`` but for ``single`` ones out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, b - a) for whole in batches for a, b in slices(whole["text"])):
            removed, kept = [], []
            for text, starts, single in zip(batch["text"], batch["starts"], batch["single"]):
                data = text.as_buffer().to_pybytes()
                if not starts.is_valid:
                    removed.append([])
                    kept.append(data)
                    continue
                steps = np.zeros(len(data) + 1, np.int32)
                np.add.at(steps, starts.values.field("start").to_numpy(), 1)
                np.add.at(steps, starts.values.field("start").to_numpy() + starts.values.field("windows").to_numpy(), -1)
                repeated = np.cumsum(steps) > 0
                if single.is_valid:
                    repeated[single.values.to_numpy()] = False
                edges = np.flatnonzero(np.diff(repeated, prepend=False))
                steps[:] = 0
                np.add.at(steps, edges[::2], 1)
                np.add.at(steps, edges[1::2] + length - 1, -1)
                edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False)).tolist()
                spans = list(zip(edges[::2], edges[1::2]))
                removed.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)])))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array([len(t.as_buffer()) for t in batch["text"]], pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                             core: int = CORE) -> DataFrame:
    """Every document without the bytes of passages that occur more than once.

    Each byte in a string of ``length`` bytes that also starts elsewhere is removed, so all
    copies of a passage go. Strings are judged in the texts as they are given, and never run from one text
    into the next. Null texts are empty, and rows that repeat a text of at least ``length``
    bytes lose it whole. Returns ``doc_id, n_bytes, removed, kept``: the removed
    byte spans ``(start, stop)``, and the remaining bytes, which may begin or end
    within a character.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.unhex(F.md5(F.col("text").cast("binary"))))
    rows = stage(texts.select("key", "text").mapInArrow(_stretches(length, core), STRETCHES), "stretches", "zstd")
    anchors = stage(rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("least"), F.max("stretch").alias("most"))
                    .where("n > 1").drop("n"), "shared_anchors", "zstd")
    shared = stage(rows.join(anchors, "anchor").select(
        "key", "start", "windows", "anchor", "stretch", (F.col("least") != F.col("most")).alias("mixed")), "shared_stretches", "zstd")
    mixed = shared.where("mixed").groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("one")).select("anchor", "n", "one.*")
    places = shared.groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("starts")).join(
        mixed.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor", "n")).alias("compared")), "key", "left")
    marked = stage(texts.join(places.hint("shuffle_hash"), "key", "left").withColumn("row", F.monotonically_increasing_id()),
                   "marked_texts", "zstd")

    # Where a window is the only one of its kind, the least row and start are its own.
    single = marked.where("compared IS NOT NULL").select("key", "row", "text", "compared").mapInArrow(
        _windows(length), "anchor bigint, window bigint, n bigint, row bigint, start bigint").groupBy("anchor", "window").agg(
        F.sum("n").alias("n"), F.min("row").alias("row"), F.min("start").alias("start")).where("n = 1").groupBy("row").agg(
        F.collect_list("start").alias("single"))
    unsure = F.coalesce(F.exists("compared", lambda place: place["n"] == 1), F.lit(False))
    ready = marked.where(~unsure).select("doc_id", "text", "starts", F.lit(None).cast("array<bigint>").alias("single"))
    judged = marked.where(unsure).join(single.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "starts", "single")
    return ready.unionByName(judged).mapInArrow(
        _without(length), texts.select("doc_id", F.lit(0).cast("bigint").alias("n_bytes"), F.expr(
            "cast(null AS array<struct<start: bigint, stop: bigint>>)").alias("removed"), F.col("text").cast("binary").alias("kept")).schema)
