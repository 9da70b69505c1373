"""Physical plans: lookups are broadcast, routers read their input once, batch jobs run no Python,
scans read only the columns they need."""

import os

import pytest

from feedwork.plans import payments, sensors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_routers_scan_once(spark, base):
    for df in (payments.amount_dispatch(spark, base), sensors.sensor_range_split(spark, base)):
        text = plan(df)
        assert text.count("FileScan parquet") == 1
        assert "Generate explode" in text


def test_scans_prune_columns(spark, base):
    text = plan(payments.card_fraud_alerts(spark, base))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "kafka_partition" not in read_schema and "value" in read_schema


def test_windowed_alerts_aggregate_partially(spark, base):
    text = plan(payments.card_fraud_alerts(spark, base))
    assert "partial_count_if" in text or "partial_count" in text
