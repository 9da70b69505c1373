"""Quality rules, source mixing, page addresses and personal data against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedwork.llm import jobs, mixing, personal, quality_rules, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_plain_python(spark, odd_docs, odd_rows, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    for frame, rows in ((docs, docs.collect()), (odd_docs, odd_rows)):
        texts = {r[0]: r[1] for r in rows}
        got = quality_rules.quality_verdicts(frame).collect()
        assert len(got) == len(rows)
        for r in got:
            want = plain_counts(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
            assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
            assert not (r.base_failed and r.kept)


def test_verdicts_keep_good_texts_and_find_junk(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    rows = jobs.quality_rule_verdicts(spark, base).where("NOT base_failed").join(labels, "doc_id").collect()
    for label, least in ((1, 0.99), (0, 0.9)):
        of = [r.kept == bool(label) for r in rows if r.quality == label]
        assert sum(of) >= least * len(of), (label, sum(of), len(of))


def filled_targets(sizes: dict, weights=(5, 2, 1), percent=150, passes=2) -> dict:
    """Give every source its share again and again until none is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values()) * percent / 100
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= passes * sizes[s]}
        for s in full or open_:
            target[s] = passes * sizes[s] if full else unit * weight[s]
            left -= target[s] if full else 0
        open_ -= full or open_
    return target


def test_mix_reaches_targets(spark, odd_docs, data_dir):
    landed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    for docs in (landed, odd_docs):
        rows = docs.select("doc_id", "text", "source").collect()
        sizes = Counter()
        for r in rows:
            sizes[r.source] += len(WORD.findall(r.text or ""))
        source, want = {r.doc_id: r.source for r in rows}, filled_targets(sizes)
        taken = Counter()
        for r in mixing.mixing_schedule(docs).collect():
            s = source[r.doc_id]
            assert abs(r.target - want[s]) < 1e-6 * max(1, want[s]) and r.source_size == sizes[s]
            assert 0 <= r.taken <= r["size"]
            taken[s] += r.taken
        assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_mixed_documents_are_whole_but_for_the_last(spark, odd_docs):
    docs = odd_docs.where("doc_id IS NOT NULL")
    schedule = {(r.doc_id, r["pass"]): r.taken for r in mixing.mixing_schedule(docs).collect()}
    mixed, texts = mixing.mix_documents(docs), {r.doc_id: r.text for r in docs.collect()}
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        assert (texts[r.doc_id] or "").startswith(r.text or "")
        words[r.doc_id] += len(WORD.findall(r.text or ""))
    assert all(words[d] == sum(schedule[d, p] for p in (1, 2)) for d in texts if d != 13)


def test_mixing_repeated_rows(spark):
    """Forty equal rows are sent as often as any other document: twice at most, never once for each other."""
    docs = spark.createDataFrame([(1, "a b c", "x")] * 40 + [(i, "a b c", "x") for i in range(2, 42)], "doc_id bigint, text string, source string")
    schedule = mixing.mixing_schedule(docs)
    assert schedule.groupBy("doc_id", "place").sum("taken").where("`sum(taken)` > 6").isEmpty()
    assert mixing.mix_documents(docs).where("doc_id = 1").count() <= 80


@pytest.mark.parametrize(("url", "want"), [
    ("http://a.example.net/en/x?y#z", ("a.example.net", "/en/x", "example.net/en/", "allow")),
    ("http://A.Example.NET/de/x", ("a.example.net", "/de/x", "net/", "block")),
    ("http://example.net?/en/", ("example.net", "", None, "allow")),
    ("http://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("http://x.org/fr/casino://a", ("x.org", "/fr/casino://a", "org/fr/", "allow")),
    ("http://casino-club.example.org/en/", ("casino-club.example.org", "/en/", None, "block")),
    ("http://alphabet.example.org/better-bonuses/", ("alphabet.example.org", "/better-bonuses/", None, "allow")),
    ("http://x.example.org/free/poker", ("x.example.org", "/free/poker", None, "block")),
    ("http://x.example.org/free/free-free", ("x.example.org", "/free/free-free", None, "allow")),
    ("x.net/en/", ("", "", None, "allow")), ("", ("", "", None, "allow")), (None, ("", "", None, "allow"))])
def test_url_verdicts(spark, url, want):
    row = urls.judge_urls(spark.createDataFrame([(1, url, "x")], "page_id int, url string, host string")).first()
    assert row[1:] == want


@pytest.mark.parametrize(("address", "want"), [
    # Made-up addresses in several languages, none of them from the landed pages.
    ("sports-betting.example.org/tips", True), ("www.onlinepoker.example.org/", True), ("x.example.org/wetten/bonus", True),
    ("apuestas-deportivas.example.org/", True), ("paris-sportifs.example.org/", True), ("buy_meds.example.org/", True),
    ("viagra-kaufen.example.org/", True), ("x.example.org/pilules/gratuites", True), ("adult-videos.example.org/", True),
    ("adserver.example.org/b.js", True), ("click.tracker-ads.example.org/", True), ("link-farm.example.org/", True),
    ("x.example.org/bet/bets", False), ("x.example.org/cheap-flights/free-breakfast", False), ("visit-paris.example.org/live", False),
    ("x.example.org/girls-track-team/results", False), ("x.example.org/farm/free-range-eggs", False), ("x.example.org/adult-education", False),
    ("x.example.org/live-order-tracking", False), ("x.example.org/traffic-free-routes", False), ("x.example.org/spam-filter", False),
    ("alphabets.example.org/spillpills", False), ("x.example.org/road-network/load-server", False)])
def test_vocabulary_in_several_languages(address, want):
    assert urls.is_blocked(address) == want


@pytest.mark.parametrize("address, want", [
    ("youporn.example.org/", True), ("888casino.example.org/", True), ("freepokergames.example.org/", True), ("mysexyporntube.example.org/", True),
    ("x.example.org/top10casinos", True), ("bestcasinosites.example.org/", True), ("jackpotcitycasino.example.org/", True),
    ("newsextra.example.org/", False), ("essexnews.example.org/", False), ("livescience.example.org/free", False),
    ("topgames.example.org/", False), ("x.example.org/8b7bet9f/a1win2", False), ("casinorum.example.org/", False), ("wincity.example.org/", False)])
def test_words_run_together(address, want):
    """A term within a longer word counts only where terms, plain words and numbers make up all of it."""
    assert urls.is_blocked(address) == want


def plain_spans(text: str) -> list:
    """The full formats as plain patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        checked = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(checked) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_full_formats_match_plain_patterns(spark, data_dir):
    # Made-up addresses and numbers, whole, cut short and run together.
    odd = ["a@b.c_d@e.f x@@y.z .@-.- a@b a@b.c.", "1.2.3.4.5.6.7.8 001.002.003.0255 999.1.1.1 0000000001.1.1.1", "4111 1111-1111 1111 é 4111111111111112",
           "4111111111111111 4111111111111111", "+1 (314) 555-4198 +1-2 +12345678) +1234567890123456 ++49 30 1234567.", "é@x.de ü+41 44 123 45 67", ""]
    for text in odd:
        got = [(personal.KINDS[k], a, b) for k, a, b in personal.full_spans(text)]
        assert got == plain_spans(text), text
    texts = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    want = {r.doc_id: plain_spans(r.text or "") for r in texts.collect()}
    for r in jobs.personal_data_spans(spark, os.path.join(data_dir, "sf0.01")).collect():
        spans = [f"{k}:{a}:{b}" for k, a, b in want[r.doc_id]]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(filter(None, r.spans.split(",")))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in want[r.doc_id]) for k in personal.KINDS)


def test_national_phone_numbers_are_added_and_other_numbers_are_not(spark):
    # Made-up numbers: most documents give the country prefix, a few don't.
    texts = [f"{('call', 'ring')[i % 2]} +1 ({200 + i}) 555-{1000 + i} today" for i in range(400)] + [f"in {1900 + i} it had 12.{i % 90 + 10} parts" for i in range(400)]
    texts += ["ring (212) 555-1234 now", "order 4929 0000 0000 0001 went out"]
    rows = personal.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    added = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.added] for r in rows}
    assert added.pop(800) == [(3, 5, 19)]
    assert not any(added.values())


def test_many_national_numbers_among_other_kinds_are_all_added(spark):
    # Made-up numbers and addresses: a third of the phone numbers lack the prefix, and other numbers abound.
    texts = [f"{('call', 'ring')[i % 2]} {'' if i % 3 == 0 else '+1 '}({200 + i}) 555-{1000 + i} today" for i in range(600)]
    texts += [f"on 20{i % 90 + 10}-{i % 12 + 1:02}-{i % 28 + 1:02} we sold {i % 90 + 10}.50 in release {i % 90 + 10}.{i % 80 + 10}.{i % 70 + 10}.x, "
              f"seen {1800 + i % 90}-{1900 + i % 90}" for i in range(600)]
    rows = personal.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    added = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.added] for r in rows if r.added}
    assert added == {i: [(3, 5, 19)] for i in range(0, 600, 3)}


def test_empty_tables(spark, no_docs):
    assert quality_rules.quality_verdicts(no_docs).collect() == []
    assert mixing.mixing_schedule(no_docs).collect() == []
    assert personal.personal_spans(no_docs).collect() == []
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []


def test_targets_of_tied_sources(spark):
    """Sources with equal size and weight share what the full ones leave over."""
    def shared(sizes, weights=(5, 2, 1)):
        left, open_ = 1.5 * sum(sizes), dict(enumerate(sizes))
        targets = {}
        while open_:
            weight = {i: weights[i % 3] for i in open_}
            full = [i for i in open_ if 2 * open_[i] <= left * weight[i] / sum(weight.values())]
            if not full:
                return targets | {i: left * w / sum(weight.values()) for i, w in weight.items()}
            for i in full:
                targets[i] = 2 * open_.pop(i)
                left -= targets[i]
        return targets
    for sizes in ([1000, 10, 10, 1000], [500, 200, 100, 500, 200, 100], [7] * 9, [0, 5, 0, 5, 1000]):
        table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size bigint")
        got = {int(r.source[1:]): r.target for r in mixing.source_targets(table).collect()}
        assert got == pytest.approx(shared(sizes)), sizes


def test_unprefixed_phone_numbers_in_a_small_corpus(spark):
    """Made-up numbers, a tenth of them without their country prefix, among dates and prices."""
    rnd = random.Random(2)
    number = lambda: f"({rnd.randint(200, 999)}) {rnd.randint(200, 999)}-{rnd.randint(1000, 9999)}"
    rows = [(i, f"Please call {'' if i % 10 == 0 else '+1 '}{number()} before 2024-05-{rnd.randint(10, 28)} or pay {rnd.randint(10, 99)}.50 USD.")
            for i in range(160)]
    found = personal.personal_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(len(r.full) == (r.doc_id % 10 > 0) for r in found)
    added = [r.doc_id for r in found if r.added]
    assert added and set(added) <= set(range(0, 160, 10)) and len(added) >= 14


def test_every_example_of_personal_data_counts(spark):
    """Made-up numbers: more examples of one kind than weigh in full, and a threshold that depends on how many were right."""
    text = "Please call +1 (212) 555-0100 before noon. " * 300
    found = spark.createDataFrame([(i, text) for i in range(40)], "doc_id bigint, text string").mapInArrow(
        personal._found, f"doc_id bigint, full {personal.SPANS}, loose {personal.SPANS}, facts array<array<int>>, examples array<array<int>>")
    facts, times = personal.example_counts(found)
    assert times.sum() == 12_000 > personal.KIND_WEIGHT and set(facts[:, 0]) == {1}
    both = np.concatenate([facts, facts - np.eye(1, facts.shape[1], dtype=int)])
    for wrong, good in ((100, True), (200, False)):  # of the same format, so no tree tells them from right ones
        _, cuts = personal.train_selector(both, np.concatenate([times, [wrong] + [0] * (len(facts) - 1)]))
        assert np.isfinite(cuts[3]) == good


def test_personal_data_in_odd_documents(odd_docs, no_docs):
    found = personal.personal_spans(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r.full for r in found)
    assert personal.personal_spans(no_docs).collect() == []
