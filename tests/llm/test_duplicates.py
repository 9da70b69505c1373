"""Exact and near duplicates against plain Python over all pairs."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedwork.llm import exact, nearcopies

from .conftest import SCHEMA, sentence

BLANKS = re.compile(r"[\x20\x09-\x0D]+")


def components(rows: list[tuple], percent: int) -> dict:
    """Smallest id reachable over links of ``percent`` hundredths similarity, by comparing all sets that share a shingle."""
    sets, holders = {}, defaultdict(set)
    for doc, text, *_ in rows:
        words = [w for w in BLANKS.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for s in sets[doc]:
            holders[s].add(doc)
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in set().union(*(holders[s] for s in sets[a])) if sets[a] else ():
            both = len(sets[a] & sets[b])
            if a < b and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in sets}


def test_exact_groups_match_plain_python(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc, text, *_ in odd_rows:
        groups[hashlib.sha256(BLANKS.sub("", text or "").encode()).hexdigest()].append((-len(text or ""), doc is None, doc or 0))
    got = exact.exact_duplicates(odd_docs, bucket_entries=2).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        group = groups[r.text_sha256]
        assert r.group_size == len(group)
        assert (r.keep_id or 0) == min(group)[2]
        assert r.kept == (r.doc_id == r.keep_id)
    assert len({r.bucket for r in got}) > 1  # the directory has split


def test_directory_buckets_hold_no_more_than_allowed(spark):
    cells = [(c,) for c in [0] * 50 + list(range(0, 65536, 997)) + [65535] * 3]
    directory = exact.bucket_directory(spark.createDataFrame(cells, "cell int"), 10)
    held = spark.createDataFrame(cells, "cell int").join(directory, "cell").groupBy("bucket").agg(
        F.count("*").alias("n"), F.countDistinct("cell").alias("cells")).collect()
    assert sum(r.n for r in held) == len(cells)
    assert all(r.n <= 10 or r.cells == 1 for r in held)


def test_dropping_exact_copies_keeps_columns_and_odd_rows(odd_docs):
    docs = odd_docs.withColumn("kept", F.lit("mine")).withColumn("digest", F.lit(1))
    left = exact.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 6, 7, 8, 9, 10, 11, 12, 13]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_components_match_all_pairs(spark, odd_docs, odd_rows, data_dir, percent):
    """A chain, a loosely edited group and a group around a hub; then landed documents."""
    rnd = random.Random(5)
    rows, words = [], sentence(9, 150).split()
    for doc in range(100, 180):  # copies with up to nine changed words
        copy = list(words)
        for _ in range(rnd.randint(0, 9)):
            copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(10 ** 6)}"
        rows.append((doc, " ".join(copy), "en", "a", 0))
    chain = sentence(10, 150).split()
    for doc in range(200, 215):  # each is similar to its neighbours only
        chain[(doc - 200) * 9] = f"v{doc}"
        rows.append((doc, " ".join(chain), "en", "a", 0))
    rows += [r for r in odd_rows if r[0] is not None]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nearcopies.near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()}
    assert got == components(rows, percent)
    assert got[214][1] == 200
    landed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nearcopies.near_duplicates(landed, percent=percent).collect()}
    assert got == components(landed.select("doc_id", "text").collect(), percent)


def test_texts_from_one_template(spark):
    """Tails of different lengths take the similarity to either side of the threshold, also between short and long texts."""
    rnd = random.Random(6)
    head = sentence(12, 120)
    rows = [(doc, f"{head} {sentence(1000 + doc, rnd.randint(1, 34))}", "en", "a", 0) for doc in range(120)]
    rows += [(doc, f"{head} {sentence(1000 + doc, 40)}", "en", "a", 0) for doc in range(120, 160)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nearcopies.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == components(rows, 80)
    assert 1 < len({component for _, component in got.values()}) < 160


def test_copies_with_a_similarity_of_four_fifths_are_dropped(spark):
    """Three changed words of 150 leave 131 of 161 shingles in common, a similarity of 0.81."""
    words = sentence(11, 150).split()
    copy = [f"changed{i}" if i in (30, 70, 110) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words), "en", "a", 0), (2, " ".join(copy), "en", "a", 0)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert nearcopies.drop_near_duplicates(docs, percent=85).count() == 2


def test_rows_without_id_link_with_nothing(odd_docs):
    rows = [r for r in nearcopies.near_duplicates(odd_docs).collect() if r.doc_id is None]
    assert [r.component_id for r in rows] == [None]


def test_signature_agreement_estimates_similarity():
    a, b = sentence(20, 400).split(), sentence(21, 400).split()
    sets = nearcopies.shingle_sets(pa.array([" ".join(a), " ".join(a[:300] + b[:100])]))
    true = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
    left, right = nearcopies.signatures(sets)
    assert abs((left == right).mean() - true) < 0.2


def test_empty_tables(no_docs):
    assert exact.exact_duplicates(no_docs).collect() == []
    assert nearcopies.near_duplicates(no_docs).collect() == []
    assert nearcopies.drop_near_duplicates(no_docs).collect() == []


def test_repeated_rows_and_ids_with_several_texts(spark):
    """Rows equal in id and text leave one; an id with two texts keeps the one that no other document has."""
    rows = [(1, "a b", 1), (1, "a b", 1), (1, "a b", 1), (2, "ab", 2), (2, "other", 3), (3, "c", 4), (None, "d", 5), (None, "d", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest int")
    left = exact.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, "a b", 1), (2, "other", 3), (3, "c", 4), (None, "d", 5)], key=str)
