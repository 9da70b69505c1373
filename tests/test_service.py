"""Executor-side HTTP enrichment with an injected fetch (no network is opened)."""

import sys

import pytest
from pyspark import cloudpickle

from feedwork.operators.service import ServiceTimeout, enrich_from_service

# The made-up fetch below must reach the executors without this folder on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_fetch(url: str, timeout: float):
    """Made up for the test: ids 1 answer 200, 2 answer 500, 3 are unreachable, 4 time out."""
    key = int(url.rsplit("/", 1)[1])
    if key == 3:
        raise ConnectionError("refused")
    if key == 4:
        raise ServiceTimeout("slow")
    return (200, f"ok {key}") if key == 1 else (500, "server error")


def test_status_bodies_and_dropped_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "msg_id long, note string")
    for ordered in (True, False):
        out = enrich_from_service(df, "msg_id", "http://svc.invalid/{key}", fetch=fake_fetch, ordered=ordered)
        got = sorted((r.msg_id, r.status, r.body) for r in out.collect())
        assert got == [(1, 200, "ok 1"), (2, 500, "server error")]


def test_timeout_fails_the_job(spark):
    df = spark.createDataFrame([(1,), (4,)], "msg_id long")
    with pytest.raises(Exception, match="slow"):
        enrich_from_service(df, "msg_id", "http://svc.invalid/{key}", fetch=fake_fetch).collect()
