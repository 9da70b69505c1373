"""Distances between sources against a plain count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedwork.llm.divergence import TERM, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least_docs, top_terms):
    """The whole result for ``(text, lang, source)`` rows."""
    holders, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(TERM, (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    result = set()
    for lang in holders:
        kept = [term for term, n in holders[lang].items() if n >= least_docs]
        counts = {s: [n[t] for t in kept] for (l, s), n in uses.items() if l == lang}
        share = lambda c: [1 + 10**9 * (n + 2) // (sum(c) + 2 * len(c)) for n in c]
        shares, typical = {s: share(c) for s, c in counts.items()}, share([sum(c) for c in zip(*counts.values())])
        for source, p in shares.items():
            far = sorted((-sum(map(distance, p, q)), other.encode()) for other, q in shares.items() if other != source)
            result |= {(lang, source, "pair", name.decode(), -value, i) for i, (value, name) in enumerate(far, 1)}
            own = sorted((-distance(a, b), t.encode()) for a, b, t, n in zip(p, typical, kept, counts[source]) if n and a > b)
            result |= {(lang, source, "term", name.decode(), -value, i) for i, (value, name) in enumerate(own[:top_terms], 1)}
    return result


def compare(docs, **options):
    options = {"least_docs": 10, "top_terms": 10} | options
    found = [tuple(r) for r in source_divergence(docs, **options).collect()]
    assert set(found) == plain([tuple(r) for r in docs.select("text", "lang", "source").collect()], **options)
    assert len(set(found)) == len(found)


def test_terms_in_many_guises(spark):
    """Each term comes in several chunks, so that documents must be told apart for the rare ones."""
    rnd = random.Random(5)
    words = ["apple", "Été", "straße", "über", "plum", "fig", "i18n", "日本"] + [f"w{chr(97 + i)}" for i in range(20)]
    guises = ["{}", "{},", "({})", "{0}-{0}", "{}'s", "2{}", "{}.\n"]
    rows = [(i, " ".join(rnd.choice(guises).format(rnd.choice(words[:2 + i % 27])) for _ in range(rnd.randint(0, 12))),
             rnd.choice(["en", "de"]), rnd.choice("abc")) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(7)
    compare(docs)
    compare(docs, least_docs=3, top_terms=2)


def test_odd_documents(odd_docs, no_docs):
    compare(odd_docs.withColumn("term", F.lit("x")).withColumn("row", F.lit(1)), least_docs=2)
    compare(odd_docs)
    assert source_divergence(no_docs).count() == 0
