"""Repeated passages against a look at every window of every text."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedwork.llm.passages import BLOCK, remove_repeated_passages
from tests.llm.conftest import SCHEMA, sentence


def plain(rows, length):
    """Removed spans and remaining bytes of each ``(doc_id, text)``."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(data[i:i + length] for _, data in texts for i in range(len(data) - length + 1))
    result = []
    for doc_id, data in texts:
        gone = set()
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone.update(range(i, i + length))
        starts = [i for i in sorted(gone) if i - 1 not in gone]
        stops = [i + 1 for i in sorted(gone) if i + 1 not in gone]
        result.append((doc_id, len(data), list(zip(starts, stops)), bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(result, key=str)


def removed(docs, **options):
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept))
                   for r in remove_repeated_passages(docs, **options).collect()), key=str)


def test_shared_passages_go_to_the_byte(spark):
    shared, other = sentence(50, 90), sentence(51, 90)
    texts = [shared, f"{sentence(52, 40)} {shared} {sentence(53, 40)}", f"x{shared[20:]}y{other}", shared[:399], shared[5:405],
             f"{other[7:]} {sentence(60, 30)} {other[:450]}", "ab" * 500, "é" * 300, sentence(61, 200), None, "", "b" * 399]
    texts += [f"{sentence(70 + i, 20)}. {shared}" for i in range(30)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert removed(docs) == plain(rows, 400)


def test_other_lengths(spark):
    rows = [(i, " ".join(sentence(j, 6) for j in (i % 3, i, i % 5))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert removed(docs, length=40, core=25) == plain(rows, 40)


def test_odd_documents(odd_docs, odd_rows, no_docs):
    found = {r.doc_id: r for r in remove_repeated_passages(odd_docs.withColumn("key", F.lit(1)).withColumn("n", F.lit(2))).collect()}
    assert found[4].n_bytes == 0 and found[4].removed == [] and bytes(found[4].kept) == b""
    assert bytes(found[10].kept) == b"" and found[9].removed == []
    assert [r[0] for r in odd_rows if r[0] not in found] == []
    assert remove_repeated_passages(no_docs).count() == 0


def test_a_passage_across_pieces_of_a_long_text(spark):
    passage = sentence(80, 120)
    text = sentence(81, 60_000)
    rows = [(1, text[:BLOCK - 300] + passage + text[BLOCK - 300:]), (2, passage)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA.split(", lang")[0])).collect()}
    assert bytes(found[2].kept) == b"" and bytes(found[1].kept).decode() == text
