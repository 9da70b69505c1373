"""Card limits against a plain loop, over several files and restarts. All payments are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from feedwork.streaming import limits
from test_carried import at, over_files, parsed, payment


def test_decisions_equal_a_plain_loop(spark):
    rnd = random.Random(8)
    rows = [(at(i * 400), payment(f"c{rnd.choice([0, 0, 0, 1, 2])}", rnd.choice([0, -60, 12.35, 99.99, 180, 499.99, 500, 500.01]),
                                  at(i), fx=rnd.choice(["CHF", "EUR"]))) for i in range(300)]
    rows += [(at(300 * 400 + i), rows[i * 7][1]) for i in range(30)]  # retries, most of them in a later file
    rows += [(at(300 * 400 + 40), None), (at(300 * 400 + 41), "{")]
    out, landed = over_files(spark, rows, lambda stream, out: limits.run_card_limits(stream, out), files=4, ends=False)

    expected, seen, spent = {}, set(), defaultdict(Decimal)
    text = {offset: value for offset, _, _, value in landed}
    for offset, arrival, _, p in parsed(landed):
        if text[offset] in seen:
            continue
        seen.add(text[offset])
        key, amount = (p["cc_id"], p["fx"], arrival.date()), Decimal(str(p["amount_orig"]))
        approved = amount <= 0 or spent[key] + amount <= 500
        expected[offset] = (amount, spent[key], approved, "approved" if approved else "declined")
        spent[key] += amount if approved else 0
    got = {r.msg_offset: (r.amount_orig, r.spent_before, r.approved, r.topic) for r in limits.read_decisions(spark, out).collect()}
    assert got == expected and {r[2] for r in got.values()} == {True, False}
