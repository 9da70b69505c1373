"""Features of payments at their arrival, worked out by hand. All payments are made up for the test."""

import datetime as dt
from feedwork.plans.erasure import TEXTS, erase_cards
from feedwork.session import run_database


def at(minute):
    return dt.datetime(2024, 5, 6, 8) + dt.timedelta(minutes=minute)


def test_erasure_leaves_other_rows_and_nothing_to_erase(spark):
    card, other = "1111-2222-3333-4447", "1111-2222-3333-4440"
    rows = {"payment_feed": [(1, f'{{"cc_id":"{card}"'), (2, f"9999-{card}"), (3, other), (4, None), (5, "")],
            "ticket_lines": [], "chargebacks": [(1, f"see {card}", 3), (2, None, 2), (3, None, 3), (4, other, 4)]}
    columns = {name: f"{key} bigint, {text} string" + (", msg_offset bigint" if name == "chargebacks" else "")
               for name, (key, text) in TEXTS.items()}
    tables = {name: spark.createDataFrame(rows[name], columns[name]) for name in TEXTS}
    numbers, database = spark.createDataFrame([(card,)], "number string"), run_database(spark, "erasure_test")[0]
    first = {r.feed: (r.landed, r.erased, r.kept) for r in erase_cards(tables, numbers, database).collect()}
    assert first == {"payment_feed": (5, 2, 3), "ticket_lines": (0, 0, 0), "chargebacks": (4, 2, 2)}
    assert sorted(r.msg_offset for r in spark.table(f"{database}.payment_feed").collect()) == [3, 4, 5]
    again = erase_cards({name: spark.table(f"{database}.{name}") for name in TEXTS}, numbers, run_database(spark, "erasure_test")[0])
    assert all(r.erased == 0 and r.landed == r.kept for r in again.collect())
