"""Feeds that land as a folder of files, one table each, are read whole by the streaming jobs."""

# All messages in this module are made up for the test.

import datetime as dt
import json

import pytest

from feedwork.plans import streams

T0 = dt.datetime(2024, 5, 6, 4, 0, 0)
MS = 1_714_968_000_000
PAID = {"timestamp": MS, "cc_id": "a", "cc_type": "Visa", "shop_id": 1, "shop_name": "s", "fx": "CHF", "fx_account": "EUR"}
FEEDS = {
    "payment_feed": [{**PAID, "amount_orig": 300}, {**PAID, "amount_orig": 250}, {**PAID, "amount_orig": 200}],
    "fx_feed": [{"fx_ts": MS + s, "fx": "CHF", "fx_target": "EUR", "fx_rate": rate} for s, rate in ((1, 0.9), (3, 0.8), (2, 0.7))],
    "road_feed": [{"sensor_ts": MS, "sensor_id": i, "temp": i, "rain_level": 1, "visibility_level": 9} for i in (5, 6, 5)],
    "sensor_feed": [{"sensor_ts": MS + s, "sensor_id": 7, **{f"sensor_{i}": s for i in range(12)}} for s in (1, 3, 2)],
}
#: What each job returns of some columns.
WANT = {
    "card_limit_authorization": (["msg_offset", "approved"], [(0, True), (1, False), (2, True)]),
    "latest_rate_table_merge": (["fx_offset", "fx_rate"], [(1, 0.8)]),
    "payment_monitor_topics": (["topic", "trx_no"], [("card_type_total", 3), ("shop_count", 3)]),
    "payment_table_upsert": (["msg_offset", "event_hour"], [(0, 4), (1, 4), (2, 4)]),
    "road_weather_keyed_load": (["sensor_id", "city"], [(5, "X"), (6, "X")]),
    "sensor_count_archive": (["sensor_id", "msg_no"], [(7, 3)]),
    "sensor_latest_state": (["sensor_id", "msg_offset", "sensor_0"], [(7, 1, 3)]),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Every feed in a folder of its own, with one message in each file."""
    base = tmp_path_factory.mktemp("landed")
    for feed, messages in FEEDS.items():
        for i, message in enumerate(messages):
            row = spark.createDataFrame([(i, 0, T0 + dt.timedelta(seconds=i), json.dumps(message))],
                                        "msg_offset bigint, kafka_partition int, arrival_ts timestamp, value string")
            row.coalesce(1).write.mode("append").parquet(str(base / f"{feed}.parquet"))
    sites = [(i, "X", 1.0, 2.0) for i in (5, 6)]
    spark.createDataFrame(sites, "site_id int, city string, lat double, lon double").write.parquet(str(base / "sensor_sites.parquet"))
    return str(base)


@pytest.mark.parametrize("job", WANT)
def test_job_reads_all_files_of_its_feed(spark, landed, job):
    columns, want = WANT[job]
    assert sorted(map(tuple, getattr(streams, job)(spark, landed).select(*columns).collect())) == want


@pytest.mark.parametrize("job", ["payment_table_upsert", "road_weather_keyed_load"])
def test_job_stores_nothing_of_a_feed_without_good_messages(spark, tmp_path, job):
    sites = spark.createDataFrame([], "site_id int, city string, lat double, lon double")
    sites.write.parquet(str(tmp_path / "sensor_sites.parquet"))
    for feed in ("payment_feed", "road_feed"):
        row = spark.createDataFrame([(0, 0, T0, "{}")], "msg_offset bigint, kafka_partition int, arrival_ts timestamp, value string")
        row.write.parquet(str(tmp_path / f"{feed}.parquet"))
    assert getattr(streams, job)(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", ["card_limit_authorization", "latest_rate_table_merge", "payment_monitor_topics", "payment_table_upsert",
                                 "road_weather_keyed_load", "sensor_count_archive", "sensor_latest_state"])
def test_job_returns_no_rows_before_the_first_file_lands(spark, tmp_path, job):
    sites = spark.createDataFrame([], "site_id int, city string, lat double, lon double")
    sites.write.parquet(str(tmp_path / "sensor_sites.parquet"))
    for feed in FEEDS:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert getattr(streams, job)(spark, str(tmp_path)).collect() == []
