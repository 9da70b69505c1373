"""Topic sinks, stream de-duplication, CSV scans and text outputs of enriched messages."""

# All rows in this module are made up for the test.

import csv
import datetime as dt
import io
import json
import os
import tempfile


from feedwork.operators import dedup
from feedwork.plans import sensors
from feedwork.sources import warehouse
from feedwork.streaming import jobs
from feedwork.streaming.topics import ENVELOPE, kafka_options, read_topic, write_topic

T0 = dt.datetime(2024, 5, 6, 4, 0, 0)


def test_write_topic_to_files_once(spark):
    root = tempfile.mkdtemp(prefix="topic-")
    rows = [(i, 0, T0 + dt.timedelta(seconds=i), f"v{i}") for i in range(4)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(root, "src", "p=1"))
    for _ in range(2):  # the second run finds nothing new and writes nothing
        q = write_topic(read_topic(spark, os.path.join(root, "src")), os.path.join(root, "out"),
                        os.path.join(root, "ckpt"))
        jobs._run(q)
    assert sorted(r.value for r in spark.read.text(os.path.join(root, "out")).collect()) == ["v0", "v1", "v2", "v3"]


def test_kafka_options_are_explicit():
    opts = kafka_options("broker:9092", "cctrx", start="earliest", committed_only=True, max_per_trigger=10_000)
    assert opts["startingOffsets"] == "earliest" and opts["kafka.isolation.level"] == "read_committed"
    assert opts["maxOffsetsPerTrigger"] == "10000" and opts["subscribe"] == "cctrx"


def test_stream_retry_dedup_within_horizon(spark):
    root = tempfile.mkdtemp(prefix="dedup-")
    rows = [(0, 0, T0, "a"), (1, 0, T0 + dt.timedelta(seconds=3), "a"), (2, 0, T0 + dt.timedelta(seconds=4), "b")]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(root, "src", "p=1"))
    out = dedup.drop_retries(read_topic(spark, os.path.join(root, "src")), ["value"], "10 minutes")
    q = (out.writeStream.format("memory").queryName("retries").option("checkpointLocation", os.path.join(root, "c"))
         .trigger(availableNow=True).start())
    jobs._run(q)
    assert sorted((r.msg_offset, r.value) for r in spark.table("retries").collect()) == [(0, "a"), (2, "b")]


def test_scan_csv_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made up for the test: a padded number and a name with a quoted comma
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('1714968000000,5000-1,Visa,17,"Rovers, B", 12.50,CHF,EUR,1714968000001,1.1\n')
    schema = ("trxtsd bigint, creditcardid string, creditcardtype string, shopid int, gamename string, "
              "amount double, fx string, targetfx string, fxtsd bigint, fxrate double")
    row = warehouse.scan_csv(spark, folder, spark.createDataFrame([], schema).schema).first()
    assert (row.gamename, row.amount, row.fxrate) == ("Rovers, B", 12.5, 1.1)


def test_message_locations_as_csv_and_json(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    located = sensors.message_location_lookup(spark, base)
    first = located.orderBy("msg_offset").first()
    as_json = sensors.message_location_text(located, as_json=True).orderBy("msg_offset").first()
    as_csv = sensors.message_location_text(located, as_json=False).orderBy("msg_offset").first()
    assert json.loads(as_json.text)["uuid"] == first.uuid
    assert next(csv.reader(io.StringIO(as_csv.text)))[3] == first.uuid


def test_command_line_runner_writes_a_new_folder(spark, data_dir):
    from feedwork.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["payments.top_shops_by_volume", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10
