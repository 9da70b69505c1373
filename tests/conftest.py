"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedwork.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="feedwork-test-")
    session = build_session("local[4]", "feedwork-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (from TEST_DATA_DIR)."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


def envelope_rows(spark, values, start_offset=0, partition=0, base_ms=1_714_968_000_000, step_ms=1000):
    """A landed topic table of the given payloads, in arrival order."""
    import datetime as dt
    rows = []
    for i, v in enumerate(values):
        ts = dt.datetime.fromtimestamp((base_ms + i * step_ms) / 1000, dt.timezone.utc).replace(tzinfo=None)
        rows.append((start_offset + i, partition, ts, v))
    return spark.createDataFrame(rows, "msg_offset bigint, kafka_partition int, arrival_ts timestamp, value string")
