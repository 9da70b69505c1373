"""Approximate reports stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F
from feedwork.plans import payments, sensors


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_cards_within_tolerance(spark, base):
    approx = payments.shop_distinct_cards_approx(spark, base)
    trx = payments.payment_rows(spark, base)
    exact = trx.groupBy("shop_id", F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        F.count_distinct("cc_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["shop_id", "hour_start"], "full").collect()
    assert rows
    for r in rows:
        assert r.payments == r.n
        tol = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.cards - r.exact) <= tol


def _rank_ok(values, q, got, slack):
    """``got`` is a value whose rank range among ``values`` comes within ``slack`` of ``q * n``."""
    n = len(values)
    lo = sum(v < got for v in values) + 1
    hi = sum(v <= got for v in values)
    target = q * n
    return hi >= lo and lo - slack <= target <= hi + slack


def test_amount_quantiles_within_rank_error(spark, base):
    out = payments.amount_quantiles_approx(spark, base).collect()
    trx = payments.payment_rows(spark, base).select("fx", "amount_orig").collect()
    for r in out:
        values = sorted(float(t.amount_orig) for t in trx if t.fx == r.fx)
        assert r.n == len(values)
        slack = max(1, 0.005 * len(values))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, float(got), slack), (r.fx, q, got)


def test_sensor_quantiles_within_rank_error(spark, base):
    out = sensors.sensor_channel_quantiles_approx(spark, base).collect()
    rows = sensors.sensor_rows(spark, base).select(
        "sensor_id", F.date_trunc("hour", "sensor_ts").alias("h"), "sensor_0").collect()
    groups = {}
    for t in rows:
        groups.setdefault((t.sensor_id, t.h), []).append(t.sensor_0)
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.sensor_id, r.hour_start)])
        assert r.n == len(values)
        slack = max(1, 0.01 * len(values))
        assert _rank_ok(values, 0.5, r.p50, slack) and _rank_ok(values, 0.95, r.p95, slack)
