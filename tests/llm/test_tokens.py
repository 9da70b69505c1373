"""Packing and token shards: exact round trips with the tokenizer itself."""

from __future__ import annotations

import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedwork.llm import jobs, packing, shards
from feedwork.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def ids(odd_rows):
    tokenizer = Tokenizer.from_file(jobs.vocabulary_file())
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in odd_rows}


def test_word_tokenizer_equals_the_tokenizer():
    words = WordTokenizer(jobs.vocabulary_file(), remembered=3)
    for text in ["It's DON'T 123x ..!! wow.", "a\xa0b \x1c x\x85y İstanbul ΟΔΟΣ é é ́a ªb", "<|endoftext|> hi<|startoftext|>x", "Größe, naïve; ÇA!", ""]:
        for _ in range(2):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_pieces_hold_every_id_once(odd_docs, ids):
    rows, pieces = packing.pack_documents(odd_docs, jobs.vocabulary_file()).collect(), defaultdict(list)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0 and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc, want in ids.items():
        copies = 2 if doc == 13 else 1
        found = sorted(pieces[doc])[::copies]
        assert sum((p for _, p in found), []) == want


def test_buckets_hold_one_length_each(spark, odd_docs, no_docs):
    path = tempfile.mkdtemp(prefix="buckets-")
    packed = packing.pack_documents(odd_docs, jobs.vocabulary_file())
    rows = packing.write_buckets(packed, f"{path}/odd")
    assert rows.schema == packed.schema and sorted(map(repr, rows.collect())) == sorted(map(repr, packed.collect()))
    for length in {r.length for r in rows.select("length").collect()}:
        bucket = spark.read.parquet(f"{path}/odd/length={length}").selectExpr("length(ids) / 4 AS n").distinct().collect()
        assert [r.n for r in bucket] == [length]
    assert packing.write_buckets(packing.pack_documents(no_docs, jobs.vocabulary_file()), f"{path}/none").collect() == []


def test_permutation_hits_every_slot_once():
    for n in (1, 2, 3, 100, 4097):
        for key in (1, 2):
            assert sorted(shards.permute(np.arange(n), n, key)) == list(range(n))
    assert (shards.permute(np.arange(4097), 4097, 1) != shards.permute(np.arange(4097), 4097, 2)).mean() > 0.9


def test_shards_read_back_from_any_slot(spark, odd_docs, ids):
    path = tempfile.mkdtemp(prefix="shards-") + "/new"
    placed = shards.write_shards(odd_docs.repartition(3), path, jobs.vocabulary_file(), length=64, shard_rows=100).collect()
    read = {r.slot: r.ids for r in shards.read_shards(spark, path, 0, 64, 100).collect()}
    assert sorted(read) == list(range(len(placed))) == sorted(r.slot for r in placed)
    assert sum(r.n_tokens for r in placed) == sum(map(len, ids.values())) + len(ids[13])
    for r in placed:
        assert zlib.crc32(np.array(read[r.slot], "<u2").tobytes()) == r.ids_crc32
        assert r.shard == r.slot // 100 and r.byte_start == r.slot % 100 * 129
        assert all(set(read[r.slot][:r.n_tokens]) & set(ids[d]) for d in r.doc_ids)
    later = shards.read_shards(spark, path, 150, 64, 100).collect()
    assert {r.slot: r.ids for r in later} == {s: i for s, i in read.items() if s >= 150}


def test_empty_tables(no_docs):
    assert packing.pack_documents(no_docs, jobs.vocabulary_file()).collect() == []
    path = tempfile.mkdtemp(prefix="shards-") + "/new"
    assert shards.write_shards(no_docs, path, jobs.vocabulary_file()).collect() == []
