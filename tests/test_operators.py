"""Small hand-worked cases for the window, routing, running and signal operators."""

# All payments, readings and rates in this module are made up for the test.

import datetime as dt
import math
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from feedwork.operators import dedup, graph, joins, signals, windows
from feedwork.sources.staging import stage

T0 = dt.datetime(2024, 5, 6, 4, 0, 0)


def trx(spark, rows):
    """rows: (offset, seconds after T0, cc_id, amount[, fx, fx_account, shop_name])"""
    data = []
    for r in rows:
        off, sec, cc, amount = r[:4]
        fx = r[4] if len(r) > 4 else "CHF"
        acc = r[5] if len(r) > 5 else "EUR"
        shop = r[6] if len(r) > 6 else "s"
        ts = T0 + dt.timedelta(seconds=sec)
        data.append((off, ts, ts, int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000), cc, "Visa", 1, shop,
                     fx, acc, Decimal(str(amount))))
    return spark.createDataFrame(data, "msg_offset bigint, arrival_ts timestamp, event_ts timestamp, ts_ms bigint, "
                                       "cc_id string, cc_type string, shop_id int, shop_name string, fx string, "
                                       "fx_account string, amount_orig decimal(18,2)")


def test_duplicate_checkers(spark):
    two = trx(spark, [(1, 1, "x", 5), (2, 2, "y", 5)])
    assert [(r.first_fingerprint, r.trx_no) for r in windows.window_volume(two).collect()] == [("x_CHF_EUR_5.00", 2)]
    assert windows.duplicate_transactions(two).count() == 0
    three = trx(spark, [(1, 1, "x", 5), (2, 2, "y", 5), (3, 3, "y", 5)])
    assert windows.window_volume(three).collect()[0].trx_no == 3
    assert [(r.cc_id, r.trx_no) for r in windows.duplicate_transactions(three).collect()] == [("y", 2)]


def test_fraud_checks(spark):
    a = trx(spark, [(1, 1, "c", 50), (2, 2, "c", 10)])
    assert [r.trx_no for r in windows.card_bursts(a).collect()] == [2]
    assert windows.card_fraud_alerts(a).count() == 0
    b = trx(spark, [(1, 1, "c", 10), (2, 2, "c", 40), (3, 3, "c", 60)])
    assert windows.card_bursts(b).count() == 0
    assert [r.trx_no for r in windows.card_fraud_alerts(b).collect()] == [2]
    # a window is half-open: 29.999 s and 30 s fall in different windows
    c = trx(spark, [(1, 29.999, "c", 50), (2, 30, "c", 50)])
    assert windows.card_fraud_alerts(c).count() == 0


def test_denoise_fold_and_mean(spark):
    def tags(vals):
        rows = [(i, T0 + dt.timedelta(seconds=i), "Sinusoid", T0 + dt.timedelta(seconds=1), f"t{i}", float(v))
                for i, v in enumerate(vals)]
        return spark.createDataFrame(rows, "msg_offset bigint, arrival_ts timestamp, tagname string, ts timestamp, "
                                           "ts_text string, val double")
    fold = signals.denoise(tags([10, 10, 10]), method="fold").collect()[0]
    assert abs(fold.value - 20 / 3) < 1e-12 and fold.first_ts == "t0"
    assert abs(signals.denoise(tags([1, 2, 3]), method="fold").collect()[0].value - 1.5) < 1e-12
    assert abs(signals.denoise(tags([3, 2, 1]), method="fold").collect()[0].value - 7 / 6) < 1e-12
    assert signals.denoise(tags([1, 2, 3]), method="mean").collect()[0].value == 2.0
    many = [random.Random(1).uniform(-1, 1) for _ in range(60)]
    r = many[0]
    for k, x in enumerate(many[1:], 2):
        r = (r + x) / k
    assert abs(signals.denoise(tags(many), method="fold").collect()[0].value - r) < 1e-12


def test_exponential_smoothing_matches_recurrence(spark):
    rnd = random.Random(9)
    rows = [(i, "a" if i % 3 else "b", T0 + dt.timedelta(seconds=i), rnd.uniform(-2, 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "msg_offset bigint, tagname string, ts timestamp, val double")
    alpha = 0.6  # chunks of a few hundred rows are then exercised
    got = {r.msg_offset: r.smoothed for r in signals.exponential_smoothing(
        df, "tagname", ["ts", "msg_offset"], "val", alpha, bucket_col="ts").collect()}
    pdf = pd.DataFrame(rows, columns=["msg_offset", "tagname", "ts", "val"]).sort_values(["ts", "msg_offset"])
    for _, g in pdf.groupby("tagname"):
        s = None
        for off, x in zip(g.msg_offset, g.val):
            s = x if s is None else alpha * x + (1 - alpha) * s
            assert abs(got[off] - s) < 1e-9


def test_sessions_and_gaps(spark):
    t = trx(spark, [(1, 0, "c", 1), (2, 300, "c", 2), (3, 601, "c", 4), (4, 10, "d", 8)])
    out = sorted((r.cc_id, r.session_start, r.events) for r in windows.sessions(t, "cc_id", "event_ts").collect())
    assert [(c, n) for c, _, n in out] == [("c", 2), ("c", 1), ("d", 1)]
    gaps = windows.silence_gaps(t, "cc_id", "event_ts").collect()
    assert [(g.cc_id, g.gap_seconds) for g in gaps] == [("c", 301.0)]


def test_id_gaps_across_ranges(spark):
    ids = spark.createDataFrame([(i,) for i in [1, 2, 4, 9, 10, 11, 25, 25, None]], "msg_id bigint")
    out = sorted((r.after_id, r.before_id, r.missing) for r in dedup.id_gaps(ids, "msg_id").collect())
    assert out == [(2, 4, 1), (4, 9, 4), (11, 25, 13)]


def test_id_gaps_of_sparse_ids(spark):
    ids = spark.range(2000).selectExpr("id * 3000000 - 5000000 AS msg_id")
    out = sorted(tuple(r) for r in dedup.id_gaps(ids, "msg_id").collect())
    assert out == [(i * 3_000_000 - 5_000_000, (i + 1) * 3_000_000 - 5_000_000, 2_999_999) for i in range(1999)]


def test_window_join_pairs_and_edges(spark):
    t = trx(spark, [(1, 0.5, "a", 1), (2, 1.0, "b", 1), (3, 1.999, "c", 1)])
    rates = spark.createDataFrame([(10, T0 + dt.timedelta(seconds=s), "CHF", "EUR", 1.0) for s in (0.1, 0.2, 1.5)]
                                  + [(20, T0 + dt.timedelta(seconds=2), "CHF", "EUR", 1.0)],
                                  "msg_offset bigint, fx_ts timestamp, fx string, fx_target string, fx_rate double")
    pairs = joins.window_join(t, rates, ["fx", "fx_account"], ["fx", "fx_target"], "event_ts", "fx_ts", "2 seconds")
    assert pairs.count() == 9  # three payments x three rates in [0, 2); the tick at 2.000 s pairs with none


def test_asof_join(spark):
    t = trx(spark, [(1, 0, "a", 1), (2, 4, "b", 1), (3, 5, "c", 1), (4, 5, "d", 1, "USD", "EUR")])
    rates = spark.createDataFrame([(10, T0 + dt.timedelta(seconds=1), "CHF", "EUR", 1.1),
                                   (11, T0 + dt.timedelta(seconds=5), "CHF", "EUR", 1.2),
                                   (12, T0 + dt.timedelta(seconds=5), "CHF", "EUR", 1.3)],
                                  "fx_offset bigint, fx_ts timestamp, fx string, fx_target string, fx_rate double")
    out = joins.asof_join(t, rates, ["fx", "fx_account"], ["fx", "fx_target"], "event_ts", "fx_ts",
                          ["fx_offset", "fx_ts", "fx_rate"], "fx_offset")
    got = {r.msg_offset: (r.match.fx_offset if r.match else None) for r in out.collect()}
    assert got == {1: None, 2: 10, 3: 12, 4: None}
    tol = joins.asof_join(t, rates, ["fx", "fx_account"], ["fx", "fx_target"], "event_ts", "fx_ts",
                          ["fx_offset", "fx_ts", "fx_rate"], "fx_offset", tolerance="2 seconds")
    assert {r.msg_offset: (r.match.fx_offset if r.match else None) for r in tol.collect()}[2] is None


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    n, rounds = 3000, []
    monkeypatch.setattr(graph, "stage", lambda df, name: (rounds.append(name), stage(df, name))[1])
    places = F.pmod(F.col("id") * 1301, F.lit(n))  # neighbours of the chain are far apart in number
    chain = spark.range(n - 1).select(places.alias("src"), F.pmod((F.col("id") + 1) * 1301, F.lit(n)).alias("dst"))
    found = graph.connected_components(chain)
    assert found.count() == n and found.where("component != 0").isEmpty()
    assert rounds.count("labels") < 20


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(f"card:{rnd.randint(0, 40)}", f"shop:{rnd.randint(0, 15)}") for _ in range(60)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in got}


def test_tumble_event_and_processing_time(spark):
    t = trx(spark, [(1, 29.999, "a", 1), (2, 30, "a", 1)])
    rows = sorted((r.msg_offset, r.window_start, r.window_end) for r in windows.tumble(t, "30 seconds").collect())
    assert rows[0][1] == T0 and rows[1][1] == T0 + dt.timedelta(seconds=30)
    assert all(end - start == dt.timedelta(seconds=30) for _, start, end in rows)
    now = windows.tumble(t, "30 seconds", time_col=None).collect()
    assert all(r.window_start <= r.processing_ts < r.window_end for r in now)


def test_smoothing_carries_a_value_over_several_chunks(spark):
    """One huge reading, then 3,500 zeros: more than two chunks on, the smoothed value is still not zero."""
    n = 3_501
    rows = spark.range(n).select(F.lit("t").alias("tag"), F.col("id").alias("i"), F.timestamp_seconds("id").alias("at"),
                                 F.when(F.col("id") == 0, 1e160).otherwise(0.0).alias("x"))
    out = {r.i: r.smoothed for r in signals.exponential_smoothing(rows, "tag", ["at", "i"], "x", 0.2).collect()}
    expected = 1e160
    for i in range(1, n):
        expected *= 0.8
        if i in (1, 1_344, 1_345, 2_000, 2_689, 3_000):
            assert math.isclose(out[i], expected, rel_tol=1e-9), i
    assert len(out) == n
