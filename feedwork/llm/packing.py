"""Packing documents into sequences by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as it fills, and the
rest into pieces whose lengths are the powers of two that add up to it. Each
piece is a sequence of its own, so no sequence crosses documents and none is
padded. Sequences of equal length form a bucket, a folder of its own, from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwork.llm.tokens import IDS, word_tokenizer
from feedwork.llm.words import slices

#: Longest sequence; a power of two.
LONGEST = 2048


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, largest first, that add up to ``n``."""
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if n % longest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = LONGEST) -> DataFrame:
    """The sequences of all rows of ``docs``, one row each, with the token ids as little-endian 32-bit numbers.

    ``tokenizer`` is the path of a vocabulary file, as executors see it. A null or
    empty text is the end token alone; rows that repeat an id are packed as they
    come. ``sequence_id`` holds the length's exponent, the writing task and a
    number, so the ids of a length lie together and need no exchange between tasks.
    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = word_tokenizer(tokenizer).encode, TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last in slices(batch["text"]):
                rows, ids = [], []
                for doc, text in enumerate(batch["text"][first:last].to_pylist()):
                    tokens, start = encode(text), 0
                    n = len(tokens) // IDS.itemsize
                    for length in piece_lengths(n, longest):
                        rows.append((doc, start, length, n, (length.bit_length() - 1 << 56) + number))
                        ids.append(tokens[start * IDS.itemsize:(start + length) * IDS.itemsize])
                        start, number = start + length, number + 1
                doc, start, length, n, sequence = np.array(rows, np.int64).T
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][first:last].take(pa.array(doc)), "start": start, "length": length,
                    "ids": pa.array(ids, pa.binary()), "doc_tokens": n, "sequence_id": sequence,
                    "offset": np.zeros(len(rows), np.int64)})

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        packed, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def write_buckets(packed: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to the new folder ``path``, one bucket ``length=<n>`` for each length; returns them.

    A filter on ``length`` reads the files of its bucket only.
    """
    packed.write.partitionBy("length").parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path).select(*packed.columns)
