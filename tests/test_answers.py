"""The store of service answers over runs and failed tasks. Messages and the service are made up for the test."""

from __future__ import annotations

import os

import pytest

from feedwork.operators.answers import ask_missing, publish_answered, read_answers
from feedwork.operators.service import ServiceTimeout


def ids(spark, keys):
    return spark.createDataFrame([(None if k is None else str(k),) for k in keys], "id string")


def service(log, silent=()):
    """A service that notes each request in the folder ``log``."""
    def fetch(url, timeout):
        key = url.rsplit("/", 1)[1]
        with open(os.path.join(log, key), "a") as notes:
            notes.write("x")
        if int(key) in silent:
            raise ServiceTimeout(key)
        return (503, "busy") if key == "13" else (200, f"about {key}")
    return fetch


def asked(log):
    return {int(name): os.path.getsize(os.path.join(log, name)) for name in os.listdir(log)}


def test_each_id_is_asked_until_it_answers(spark, tmp_path):
    log, store = str(tmp_path / "log"), str(tmp_path / "store")
    os.mkdir(log)
    keys = ids(spark, [1, 1, 1, 2, 3, 13, None])
    assert ask_missing(keys, store, "x/{key}", fetch=service(log, [2, 3]), tasks=2) == 4
    assert ask_missing(keys, store, "x/{key}", fetch=service(log, [3]), tasks=2) == 3
    assert asked(log) == {1: 1, 2: 2, 3: 2, 13: 2}
    rows = {r.id: (r.body, r.requests) for r in read_answers(spark, store).collect()}
    assert rows == {"1": ("about 1", 1), "2": ("about 2", 2), "3": (None, 2), "13": (None, 2)}


def test_a_run_that_stops_half_way_repeats_no_stored_answer(spark, tmp_path):
    log, store = str(tmp_path / "log"), str(tmp_path / "store")
    os.mkdir(log)
    calm = service(log)

    def breaks_down(url, timeout):
        if int(url.rsplit("/", 1)[1]) == 7:
            raise RuntimeError("the worker is lost")
        return calm(url, timeout)

    with pytest.raises(Exception, match="the worker is lost"):
        ask_missing(ids(spark, range(20)), store, "x/{key}", fetch=breaks_down, tasks=1, concurrency=1, block=1)
    before = asked(log)
    stored = {int(r.id) for r in read_answers(spark, store).where("body IS NOT NULL").collect()}
    ask_missing(ids(spark, range(20)), store, "x/{key}", fetch=calm, tasks=1)
    after = asked(log)
    assert set(after) == set(range(20)) and all(after[key] == before[key] for key in stored)


def test_messages_are_published_once_when_answered(spark, tmp_path):
    log, store, topic = (str(tmp_path / name) for name in ("log", "store", "topic"))
    os.mkdir(log)
    messages = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, None)], "msg_offset bigint, msg_id bigint")
    for silent, offsets in (([6], [1, 2]), ([], [1, 2, 3]), ([], [1, 2, 3])):
        ask_missing(messages.selectExpr("CAST(msg_id AS string) AS id"), store, "x/{key}", fetch=service(log, silent), tasks=2)
        published = publish_answered(messages, "msg_id", store, topic, "answers").orderBy("msg_offset").collect()
        assert [r.msg_offset for r in published] == offsets
    assert published[2].requests == 2 and published[2].value == '{"type":"answers","msg_offset":3,"msg_id":6,"body":"about 6"}'


def test_no_messages(spark, tmp_path):
    assert ask_missing(ids(spark, []), str(tmp_path / "store"), "x/{key}") == 0
    assert read_answers(spark, str(tmp_path / "store")).isEmpty()
