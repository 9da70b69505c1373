"""Messages keep their identity: repeated JSON keys, topics with several partitions, stored models, long windows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwork.operators import signals
from feedwork.streaming.topics import kafka_envelope


def test_equal_offsets_of_two_partitions_stay_apart(spark):
    messages = spark.createDataFrame([(0, 7, b"a"), (1, 7, b"b"), (1, 8, b"c")], "partition int, offset long, value binary")
    rows = kafka_envelope(messages.withColumn("timestamp", F.current_timestamp())).orderBy("msg_offset").collect()
    assert [r.line for r in rows] == ["a", "b", "c"] and len({r.msg_offset for r in rows}) == 3
    assert all(r.committed and r.value == r.line for r in rows)


def test_window_fold_uses_every_reading(spark):
    values = [1e60] + [1.0] * 44
    start = dt.datetime(2024, 5, 6, 5)
    rows = [("t", start + dt.timedelta(milliseconds=i), str(i), start, i, v) for i, v in enumerate(values)]
    tags = spark.createDataFrame(rows, "tagname string, ts timestamp, ts_text string, arrival_ts timestamp, msg_offset long, val double")
    want = values[0]
    for k, x in enumerate(values[1:], start=2):
        want = (want + x) / k
    assert abs(signals.denoise(tags).first().value - want) < 1e-9 * want
