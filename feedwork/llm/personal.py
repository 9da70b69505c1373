"""Personal data in texts: exact formats, then candidates chosen by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers in their full
format are always found. People also write them in part: a phone number without
its country prefix, a card in other groups. Generous generators propose all such
spans, also overlapping ones. Boosted trees judge them by their format and by
what stands around them, never by the check that defines the full format.

The trees learn from the corpus itself. Right examples are full-format matches,
phone numbers without their country prefix. Wrong ones are candidates that can't be
of their kind: dates, prices, versions, failed checks, parts of other personal data.
All others are left out of training, as they may be what is looked for. One of them
is added when its score reaches the threshold at which examples of its kind, judged by
trees that hadn't seen them, were right in 99 of 100 cases.

Every example counts, both for the trees and the thresholds. Spark adds up how often each format and
surroundings occur, and only these counts are learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwork.llm.boosting import TOP, BoostedTrees, train_trees
from feedwork.llm.words import slices
from feedwork.sources.staging import stage

KINDS = ("email", "ip", "card", "phone")
#: Full formats. No match starts inside a run that an earlier start has failed on, so long runs are read once.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Candidates: anything shaped roughly like the kind.
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?: ?[@(\[]at[)\]] ?|@)[\w-]{1,63}(?:\.[\w-]{1,63})*"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:[.,:][0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){2,3}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![0-9])"),
}
AT = re.compile(r"@|[(\[]at[)\]]")
HINTS = re.compile(r"mail|contact|phone|tel|call|fax|mobil|card|visa|pay|ip|host|server|addr", re.I)
#: The country prefix of a phone number.
PREFIX = re.compile(r"\+[0-9]{1,3}(?:[ .-]+|(?=\())")
#: Dates and spans of years, and what stands next to numbers that are no phone numbers.
YEAR, DAY = "(?:1[5-9]|20)[0-9]{2}", "[0-3][0-9]"
DATE = re.compile(rf"(?:{YEAR}([-/. ]){DAY}\1{DAY}|{DAY}([-/. ]){DAY}\2{YEAR}|{YEAR}[ /-]{YEAR})(?![0-9])")
NO_PHONE_AFTER = re.compile(r"(?:[$€£¥§]|\b(?:v|version|release|isbn|usd|eur|gbp)[.:]?) ?$", re.I)
NO_PHONE_BEFORE = re.compile(r" ?(?:[$€£¥%]|(?:usd|eur|gbp|dollars?|euros?)\b)", re.I)
#: Wrong spans that every corpus may hold, for training only, and how often each counts.
WRONG, WRONG_TIMES = {
    "email": ("you@home", "meet (at)noon", "x@1"), "ip": ("10,20,30,40", "12:30:45:10", "300.1.2.3"), "card": (),
    "phone": ("2024-05-17", "17.05.2024", "1914-1918", "1200-1250", "12.50", "10 000", "10.20.30", "1234 5678 9012 3456", "25 000 000"),
}, 5
#: How many wrong candidates that could be added one known wrong candidate stands for: one number in ten passes the card check.
UNSEEN = np.array([1, 1, 1 / 9, 1])
#: What all examples of a kind weigh together at most, so that a frequent kind doesn't outweigh the others; the share of right
#: ones that a threshold must reach; and parts held back in turn.
KIND_WEIGHT, PRECISION, FOLDS = 5_000, 0.99, 4
SPANS = "array<struct<kind:int,start:int,stop:int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of those before."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def full_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of all spans in full format, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def features(kind: int, text: str, start: int, stop: int) -> list[int]:
    """Format of the span and its surroundings, as small whole numbers."""
    span, groups = text[start:stop], re.findall("[0-9]+", text[start:stop])
    lengths = [len(g) for g in groups] or [0]
    before, after = text[max(0, start - 1):start], text[stop:stop + 1]
    return [kind, len(span), sum(lengths), len(groups), lengths[0], lengths[-1], max(lengths), min(lengths),
            *(span.count(c) for c in " -./(@,"), span.count(":"), int(before.isspace() or not before),
            int(before.isalnum()), int(before in "$€£#=\"'" and before != ""), int(after.isspace() or not after),
            int(after.isalnum()), len(HINTS.findall(text, max(0, start - 24), start))]


def is_wrong(kind: int, text: str, start: int, stop: int) -> bool:
    """Whether a candidate outside all full formats can't be of its kind."""
    span = text[start:stop]
    digits = re.sub("[^0-9]", "", span)
    if KINDS[kind] == "email":
        return "." not in AT.split(span)[-1]
    if KINDS[kind] == "ip":
        return any(int(p) > 255 for p in re.findall("[0-9]+", span))
    if KINDS[kind] == "card":
        return not luhn(digits)
    return (not 7 <= len(digits) <= 15 or DATE.match(span) is not None or NO_PHONE_AFTER.search(text[max(0, start - 10):start]) is not None
            or NO_PHONE_BEFORE.match(text, stop) is not None)


def national(text: str, start: int, stop: int) -> list[int] | None:
    """Features of a full phone number as if it had been written without its country prefix."""
    prefix = PREFIX.match(text, start, stop)
    if not prefix:
        return None
    before = text[max(0, start - 24):start]
    rest, end = before + text[prefix.end():stop + 1], len(before) + stop - prefix.end()
    match = LOOSE["phone"].match(rest, len(before))
    return features(3, rest, len(before), end) if match and match.end() == end else None


def judge_candidates(text: str, full: list[tuple[int, int, int]]) -> tuple[list[list[int]], list[tuple[int, int, int]]]:
    """Examples, each a label and features, and the candidates ``(kind, start, stop)`` that may be right."""
    examples = [[1, *x] for k, i, j in full if (x := national(text, i, j) if KINDS[k] == "phone" else features(k, text, i, j))]
    unknown = []
    for k, kind in enumerate(KINDS):
        for m in LOOSE[kind].finditer(text) if k or AT.search(text) else ():
            i, j = m.span()
            met = {f for f, a, b in full if a < j and i < b}
            if k in met:
                continue
            if met or is_wrong(k, text, i, j):
                examples.append([0, *features(k, text, i, j)])
            else:
                unknown.append((k, i, j))
    return examples, unknown


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch["text"]):
            full, loose, facts, examples = [], [], [], []
            for text in batch["text"][a:b].to_pylist():
                text = text or ""
                spans = full_spans(text)
                known, some = judge_candidates(text, spans)
                full.append([dict(zip(("kind", "start", "stop"), s)) for s in spans])
                loose.append([dict(zip(("kind", "start", "stop"), s)) for s in some])
                facts.append([features(k, text, i, j) for k, i, j in some])
                examples.append(known)
            kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
            numbers = pa.list_(pa.list_(pa.int32()))
            yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "full": pa.array(full, kind), "loose": pa.array(loose, kind),
                                   "facts": pa.array(facts, numbers), "examples": pa.array(examples, numbers)})


def example_counts(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All different examples, in order, and how often each occurs."""
    known = F.transform("facts", lambda x: F.least(x, F.lit(TOP)))
    counted = found.select(F.explode("examples").alias("facts")).groupBy(known.alias("facts")).count().orderBy("facts").toArrow()
    return np.array(counted["facts"].to_pylist(), np.int64), counted["count"].to_numpy()


def train_selector(facts: np.ndarray, times: np.ndarray) -> tuple[BoostedTrees, np.ndarray]:
    """Trees on all examples, and each kind's threshold.

    Thresholds come from all examples too, each judged by trees trained on the other
    folds. The first column of ``facts`` is the label, the second the kind; a row stands for ``times``
    examples, which are dealt to the folds in turn. A kind without a threshold that is right often enough adds no spans.
    """
    x, y = facts[:, 1:], facts[:, 0]
    wrong = np.array([features(k, f"so {span} is", 3, 3 + len(span)) for k, kind in enumerate(KINDS) for span in WRONG[kind]])
    share = np.minimum(1, KIND_WEIGHT / np.maximum(1, np.bincount(x[:, 0], times, len(KINDS))))[x[:, 0]]

    def trained(counts: np.ndarray) -> BoostedTrees:
        return train_trees(np.concatenate([x, wrong]), np.concatenate([y, np.zeros(len(wrong), y.dtype)]),
                           np.concatenate([counts * share, np.full(len(wrong), WRONG_TIMES)]))

    dealt = np.concatenate([[0], np.cumsum(times)])
    folds = [np.diff((dealt + FOLDS - 1 - fold) // FOLDS) for fold in range(FOLDS)]
    logits = np.concatenate([trained(times - held).logits(x) for held in folds])
    kinds, labels, counts = np.tile(x[:, 0], FOLDS), np.tile(y, FOLDS), np.concatenate(folds)
    cuts = np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        rows = np.flatnonzero((kinds == kind) & (counts > 0))
        order = rows[np.argsort(-logits[rows], kind="stable")]
        right = np.cumsum(counts[order] * labels[order]) / np.cumsum(counts[order] * np.where(labels[order] == 1, 1, UNSEEN[kind]))
        last = np.append(np.diff(logits[order]) != 0, True)[:len(order)]
        good = np.flatnonzero((right >= PRECISION) & last)
        if len(good):
            reached = order[:good[-1] + 1]
            cuts[kind] = logits[reached[labels[reached] == 1]].min()
    return trained(times), cuts


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data in every row's whole text; a null text has none.

    Returns ``doc_id, full, added``, both lists of ``(kind, start, stop)`` with kinds
    numbered as in :data:`KINDS` and places in code points. Added spans overlap no full ones.
    """
    found = stage(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        _found, f"doc_id bigint, full {SPANS}, loose {SPANS}, facts array<array<int>>, examples array<array<int>>"), "personal_candidates")
    facts, times = example_counts(found)
    chosen = docs.sparkSession.sparkContext.broadcast(train_selector(facts, times) if len(facts) else None)

    @F.arrow_udf("array<boolean>")
    def right(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            each = rows.flatten()
            verdict = np.zeros(0, bool)
            if len(each):
                model, cuts = chosen.value
                x = np.array(each.to_pylist(), np.int64)
                verdict = model.logits(x) >= cuts[x[:, 0]]
            sizes = np.array([len(r) for r in rows], np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(verdict, pa.bool_()))

    picked = F.filter(F.arrays_zip("loose", right(F.col("facts")).alias("right")), lambda x: x["right"])
    return found.select("doc_id", "full", F.transform(picked, lambda x: x["loose"]).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop`` by kind and start, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
