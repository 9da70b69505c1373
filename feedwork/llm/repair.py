"""Cheapest repair of conversations that lost, gained or mixed up turns.

A repaired conversation may start with a system turn and then goes back and forth
between user and assistant. Each turn is kept, given another role or deleted, and
empty turns may be inserted. One whole number weighs a sequence of edits: its high
digits are the costs, and the digits below spell the edits' initials from the
left, each in a fixed number of bits, with zeros behind the last one. The least number
therefore belongs to the cheapest edits and, among these, to the first in
alphabetical order.

Faults are found per conversation from digests, and texts follow in a second pass in
which each is hashed as it comes by, so a worker never holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feedwork.llm.words import BLANK
from feedwork.sources.staging import stage

#: Edits in the order of their initials, and what each costs.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
INITIALS = " DIKR"
COSTS = {KEEP: 0, REROLE: 3, INSERT: 3, DELETE: 4}
#: What an undeleted truncated turn adds.
TRUNCATED_COST = 3
BITS = 3
#: Characters of repaired turns that a worker passes on together.
HELD_CHARS = 1 << 20

#: Where a conversation stands: before its first turn, or behind a turn of this initial.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next, and where it leads; a system turn may only come first.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STANDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
COMPLETE = (START, ASSISTANT)
FULL_ROLE = {"u": "user", "a": "assistant"}

#: Faults of a turn; the first that applies counts.
FAULTS = ("blank", "duplicate", "truncated")


@lru_cache(maxsize=1 << 14)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The cost and the initials of the best edits.

    ``initials`` has one letter for each turn, and ``faults`` its fault's first letter or a blank.
    """
    width = BITS * 3 * (len(initials) + 1)
    letters = (1 << width) - 1

    def before(edit: int, cost: int, rest: int) -> int:
        """The weight of ``edit`` followed by the edits of weight ``rest``."""
        return ((rest >> width) + cost << width) | (edit << width - BITS) | ((rest & letters) >> BITS)

    def inserted(weights: list[int | None]) -> list[int | None]:
        """The weights with turns inserted first where that is better; two are enough to complete any conversation."""
        for _ in range(2):
            weights = [min((w for w in (here, None if then is None else before(INSERT, COSTS[INSERT], then)) if w is not None),
                           default=None)
                       for here, then in ((weights[stand], weights[STANDS[NEXT[stand]]]) for stand in range(4))]
        return weights

    after = inserted([0 if stand in COMPLETE else None for stand in range(4)])
    for role, fault in zip(reversed(initials), reversed(faults)):
        here = []
        for stand in range(4):
            ways = [before(DELETE, COSTS[DELETE], after[stand])]
            if fault not in "bd":
                more = TRUNCATED_COST if fault == "t" else 0
                ways.append(before(REROLE, COSTS[REROLE] + more, after[STANDS[NEXT[stand]]]))
                if role == NEXT[stand] or (stand == START and role == "s"):
                    ways.append(before(KEEP, more, after[STANDS[role]]))
            here.append(min(ways))
        after = inserted(here)
    best = after[START]
    return best >> width, "".join(INITIALS[int(digit)] for digit in f"{best & letters:0{width // BITS}o}".rstrip("0"))


def replay(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns ``(role, text)`` that the edits of ``audit`` make of ``turns``."""
    stand = START
    for edit in audit:
        role, text = (FULL_ROLE[NEXT[stand]], "") if edit == "I" else next(turns)
        if edit == "R":
            role = FULL_ROLE[NEXT[stand]]
        if edit != "D":
            stand = STANDS[role[0]]
            yield role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and rows, from batches sorted by ``conv_id``, their first column."""
    return groupby(chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches), key=itemgetter(0))


def _audits(schema: pa.Schema):
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _conversations(batches):
            seen, turns, initials, faults = set(), set(), [], []
            for _, turn, initial, digest, blank, cut in rows:
                initials.append(initial or " ")
                faults.append("b" if blank else "d" if digest in seen else "t" if cut else " ")
                seen.add(digest)
                turns.add(turn)
            turns.discard(None)
            cost, edits = cheapest_edits("".join(initials), "".join(faults))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            row = (conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                   *(faults.count(fault[0]) for fault in FAULTS), illegal, cost, edits)
            yield pa.record_batch([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)
    return audit


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    return turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"),
                        text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    Turns are read by number, those without one first; turns of one number are read by role
    and text digest. A null role or text is an empty one, and turns without a
    conversation's id form one conversation. A turn is blank, or else a duplicate if an earlier
    one has its role and text, or else truncated if its last character other than a blank
    isn't one of ``.!?``. Blank and duplicate turns must be deleted.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing turn
    numbers, turns with each fault, neighbours whose roles don't follow each other, and the edits'
    cost and initials (Delete, Insert, Keep, Rerole).
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "digest",
        (~F.col("text").rlike(f"[^{BLANK[1:]}")).alias("blank"), (~F.col("text").rlike(f"[.!?]{BLANK}*\\z")).alias("cut"), "role")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest").drop("role")
    result = rows.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("gaps", *FAULTS, "illegal", "cost")],
                         F.lit("").alias("audit")).schema
    return rows.mapInArrow(_audits(to_arrow_schema(result)), result)


def repair_conversations(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns ``(conv_id, place, role, text)``, given the result of :func:`audit_conversations`.

    Places count from 0. Conversations of which nothing is left have no rows. Each
    conversation's turns come out in order and in one partition.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    edits = audits.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = edits.withColumn("kind", F.lit(0)).unionByName(rows.withColumn("kind", F.lit(1)))
    both = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest").select("conv_id", "role", "text")
    result = both.select("conv_id", F.lit(0).cast("bigint").alias("place"), "role", "text").schema
    return both.mapInArrow(_repaired(to_arrow_schema(result)), result)


def _repaired(schema: pa.Schema):
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conv_id, rows in _conversations(batches):
            audit = next(rows)[2]
            for place, (role, text) in enumerate(replay(audit, (row[1:] for row in rows))):
                held.append((conv_id, place, role, text))
                size += len(text) + 64
                if size >= HELD_CHARS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
    return repair


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text``, from :func:`repair_conversations`.

    Lines are hashed one after another as they come by.
    """
    result = repaired.select("conv_id", F.lit("").alias("sha256")).schema
    schema = to_arrow_schema(result)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _conversations(batches):
            digest = hashlib.sha256()
            for _, place, role, text in rows:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.record_batch([pa.array([value], field.type) for value, field in zip((conv_id, digest.hexdigest()), schema)],
                                  schema=schema)
    return repaired.mapInArrow(digests, result)
