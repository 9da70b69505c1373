"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from feedwork.llm.repair import audit_conversations, cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def searched(initials, faults):
    """The first of the cheapest edits, found by trying edits in the order of cost and spelling."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(initials) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        if not edits.endswith("II"):
            heapq.heappush(heap, (cost + 3, edits + "I", at, following))
        if at < len(initials):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if faults[at] not in "bd":
                more = 3 * (faults[at] == "t")
                heapq.heappush(heap, (cost + 3 + more, edits + "R", at + 1, following))
                if initials[at] == following or (last == "" and initials[at] == "s"):
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, initials[at]))


def test_edits_are_the_first_of_the_cheapest():
    rnd = random.Random(3)
    for _ in range(1500):
        n = rnd.randint(0, 6)
        initials, faults = "".join(rnd.choices("suuaax ", k=n)), "".join(rnd.choices("    tbd", k=n))
        assert cheapest_edits(initials, faults) == searched(initials, faults), (initials, faults)


def repaired(turns):
    audits = audit_conversations(turns).persist()
    rows = repair_conversations(turns, audits)
    texts = {}
    for r in sorted(rows.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in conversation_digests(rows).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in texts.items()}
    return {r.conv_id: tuple(r)[1:] for r in audits.collect()}, texts


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "Since \n"),
        (3, 5, "assistant", " "), (3, 6, "assistant", ""),
        (4, 1, "user", "One."), (4, 2, "user", "Two."), (None, None, None, None)], SCHEMA).repartition(4)
    audits, texts = repaired(turns.withColumn("digest", F.lit(1)).withColumn("kind", F.lit(1)))
    assert audits[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert audits[2] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert audits[3] == (0, 2, 0, 0, 1, 8, "DD") and 3 not in texts
    assert audits[4] == (0, 0, 0, 0, 1, 3, "KR") and texts[4] == ["user:One.", "assistant:Two."]
    assert audits[None] == (0, 1, 0, 0, 0, 4, "D")


def test_long_and_missing_conversations(spark):
    n = 3000
    turns = spark.range(n).select(F.lit(7).cast("bigint").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                  F.concat(F.lit("No. "), "id", F.lit(".")).alias("text"))
    audits, texts = repaired(turns.repartition(8))
    assert audits[7][-2:] == (3 * (n // 2), "KR" * (n // 2)) and len(texts[7]) == n
    assert audit_conversations(turns.limit(0)).count() == 0
