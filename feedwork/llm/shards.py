"""Token shards in training order.

Documents are tokenised one after another and cut into sequences of equal length.
A keyed Feistel permutation gives each of the n sequences a slot from 0 to n - 1;
slots at n or above, which the network's power-of-two domain has too, are permuted
on until they fall below. The slots are the order of training. They are written
as shards of equal size: ``shard=<k>`` holds the slots from ``k * shard_rows`` on,
each as the ids' little-endian 16-bit numbers and a line feed. Slot s thus starts
at byte ``s % shard_rows * (2 * length + 1)``, and a reader can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwork.llm.tokens import IDS, word_tokenizer
from feedwork.llm.words import mix32, slices
from feedwork.sources.staging import stage

#: Tokens of a sequence, sequences of a shard, and rounds of the permutation.
LENGTH, SHARD_ROWS, ROUNDS = 2048, 8192, 6
PACKED = np.dtype("<u2")


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index below ``n``; a different permutation for each ``key``."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    slots = np.array(index, np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> np.uint64(half), slots[walking] & mask
        for turn in range(ROUNDS):
            mixed = mix32(right.astype(np.uint32), (key * 0x9E3779B1 + turn * 0x85EBCA77) & 0xFFFFFFFF)
            left, right = right, left ^ (mixed & mask)
        slots[walking] = left << np.uint64(half) | right
        walking = walking[slots[walking] >= n]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Sequences of ``length`` tokens, numbered within each task; a task's last one is filled up with zeros.

    A document continues in the next sequence. Returns ``task, number, doc_ids, n_tokens, ids``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = word_tokenizer(tokenizer).encode, TaskContext.get().partitionId(), 0
        rest, owners, ends = np.array([], PACKED), [], []

        def packed(tokens: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
            """The next sequences of ``tokens``; a sequence's documents are those that end or go on after its start."""
            nonlocal number
            if not count:
                return
            starts = np.arange(count) * length
            first = np.searchsorted(ends, starts, side="right")
            last = np.searchsorted(ends, np.minimum(starts + length, ends[-1]), side="left")
            filled = np.zeros(count * length, PACKED)
            filled[:min(len(tokens), len(filled))] = tokens[:len(filled)]
            yield pa.record_batch({
                "task": np.full(count, task), "number": np.arange(number, number + count),
                "doc_ids": pa.array([owners[a:b + 1] for a, b in zip(first, last)], pa.list_(pa.int64())),
                "n_tokens": np.minimum(length, ends[-1] - starts),
                "ids": pa.array([row.tobytes() for row in filled.reshape(count, length)], pa.binary())})
            number += count

        for batch in batches:
            for a, b in slices(batch["text"]):
                texts = [np.frombuffer(encode(t), IDS).astype(PACKED) for t in batch["text"][a:b].to_pylist()]
                owners += batch["doc_id"][a:b].to_pylist()
                ends = np.concatenate([ends, len(rest) + np.cumsum([len(t) for t in texts])]).astype(np.int64)
                rest = np.concatenate([rest, *texts])
                yield from packed(rest, len(rest) // length)
                done = len(rest) // length * length
                gone = int(np.searchsorted(ends, done, side="right"))
                rest, owners, ends = rest[done:], owners[gone:], ends[gone:] - done
        yield from packed(rest, int(len(rest) > 0))

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "task bigint, number bigint, doc_ids array<bigint>, n_tokens bigint, ids binary")


def slot_column(index: Column, n: int, key: int) -> Column:
    @F.arrow_udf("bigint")
    def slot(indexes: pa.Array) -> pa.Array:
        return pa.array(permute(indexes.to_numpy(), n, key))
    return slot(index)


def write_shards(docs: DataFrame, path: str, tokenizer: str, key: int = 1, length: int = LENGTH,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write all documents as shards under the new folder ``path``; returns where each sequence went.

    Ids must fit 16 bits. Null and empty texts have the end token only. An empty table gives no shards.
    Returns ``slot, shard, byte_start, n_tokens, doc_ids, ids_crc32``.
    """
    cut = stage(token_sequences(docs, tokenizer, length).withColumn("ids_crc32", F.crc32("ids")), "sequences", "zstd")
    tasks = cut.groupBy("task").count().withColumn(
        "earlier", F.sum("count").over(Window.orderBy("task")) - F.col("count")).select("task", "earlier")
    index = F.col("earlier") + F.col("number")  # there is one row of `tasks` for each input split
    placed = cut.join(F.broadcast(tasks), "task").withColumn("slot", slot_column(index, cut.count(), key)).withColumn(
        "shard", F.expr(f"slot div {shard_rows}"))
    placed.select("shard", "slot", "ids").repartitionByRange("shard").sortWithinPartitions("shard", "slot").select(
        "shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(path)
    return placed.select("slot", "shard", (F.col("slot") % shard_rows * (PACKED.itemsize * length + 1)).alias("byte_start"),
                         "n_tokens", "doc_ids", "ids_crc32")


def read_shards(spark: SparkSession, path: str, first_slot: int = 0, length: int = LENGTH,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(slot, ids)`` from ``first_slot`` on; earlier shards aren't opened."""
    row = np.dtype([("ids", PACKED, length), ("end", "u1")])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                rows = np.frombuffer(content.as_buffer(), row)
                start = max(0, first_slot - shard * shard_rows)
                yield pa.record_batch({"slot": np.arange(start, len(rows)) + shard * shard_rows,
                                       "ids": pa.array(rows["ids"][start:].astype(np.int32).tolist(), pa.list_(pa.int32()))})

    shards = spark.read.format("binaryFile").load(path).where(F.col("shard") >= first_slot // shard_rows)
    return shards.select(F.col("shard").cast("bigint"), "content").mapInArrow(opened, "slot bigint, ids array<int>")
