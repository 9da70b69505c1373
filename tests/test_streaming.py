"""Streaming jobs: results equal the batch jobs, and stops and restarts neither lose nor repeat rows."""

# All messages in this module are made up for the test.

import datetime as dt
import json
import os
import tempfile

from feedwork.operators import ingest, windows
from feedwork.plans import streams
from feedwork.streaming import jobs, keyed
from feedwork.streaming.topics import ENVELOPE, RELAY_ENVELOPE, kafka_copies, read_topic

T0 = dt.datetime(2024, 5, 6, 4, 0, 0)


def payment(i, card, amount, sec):
    ms = int((T0 + dt.timedelta(seconds=sec) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return json.dumps({"timestamp": ms, "cc_id": card, "cc_type": "Visa", "shop_id": 1, "shop_name": "s",
                       "fx": "CHF", "fx_account": "EUR", "amount_orig": amount})


def land(spark, folder, name, rows, schema=ENVELOPE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def payment_rows(start, values):
    return [(start + i, 0, T0 + dt.timedelta(seconds=start + i), v) for i, v in enumerate(values)]


def test_relay_restart_writes_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="relay-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))

    def rows(ids, committed=True):
        return [(i, T0 + dt.timedelta(seconds=i), committed, f"msg_id:{i}, Current_time_is:2024-05-06T04:00:0{i % 10}Z")
                for i in ids]
    land(spark, src, "part=1", rows([1, 2]) + rows([3], committed=False), RELAY_ENVELOPE)
    jobs._run(jobs.run_relay(read_topic(spark, src, schema=RELAY_ENVELOPE), out, ckpt))
    jobs._run(jobs.run_relay(read_topic(spark, src, schema=RELAY_ENVELOPE), out, ckpt))  # restart, no new input
    land(spark, src, "part=2", rows([4, 5]), RELAY_ENVELOPE)
    jobs._run(jobs.run_relay(read_topic(spark, src, schema=RELAY_ENVELOPE), out, ckpt))
    got = sorted(r.msg_id for r in jobs.read_relay(spark, out).collect())
    assert got == [1, 2, 4, 5]
    assert json.loads(jobs.read_relay(spark, out).where("msg_id = 1").first().json) == {
        "type": "TEST - Exactly Once", "msg_id": 1, "Current_time_is": "2024-05-06T04:00:01Z"}


def test_insert_only_table_replay_and_rejects(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table, rejects = os.path.join(root, "t"), os.path.join(root, "r")
    schema = "k int, v string, arrival_ts timestamp"
    b0 = spark.createDataFrame([(1, "first", T0), (1, "again", T0 + dt.timedelta(seconds=1)), (2, "x", T0)], schema)
    keyed.insert_new_keys(b0, 0, table, rejects, ["k"], ["arrival_ts"])
    keyed.insert_new_keys(b0, 0, table, rejects, ["k"], ["arrival_ts"])  # replay of batch 0
    b1 = spark.createDataFrame([(1, "late", T0 + dt.timedelta(seconds=5)), (3, "y", T0)], schema)
    keyed.insert_new_keys(b1, 1, table, rejects, ["k"], ["arrival_ts"])
    stored = {r.k: r.v for r in keyed.read_inserted(spark, table).collect()}
    assert stored == {1: "first", 2: "x", 3: "y"}
    rejected = sorted((r.v, r.reason) for r in keyed.read_inserted(spark, rejects).collect())
    assert rejected == [("again", "repeated key in batch"), ("late", "key already stored")]


def test_upsert_keeps_newest_even_when_late(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    schema = "k string, ts timestamp, off bigint, v double"
    keyed.upsert_latest(spark.createDataFrame([("p", T0 + dt.timedelta(seconds=5), 1, 1.0)], schema), 0, root,
                        ["k"], ["ts", "off"])
    keyed.upsert_latest(spark.createDataFrame([("p", T0, 2, 2.0), ("q", T0, 3, 3.0)], schema), 1, root,
                        ["k"], ["ts", "off"])
    got = {r.k: r.v for r in keyed.read_upserted(spark, root, ["k"], ["ts", "off"]).collect()}
    assert got == {"p": 1.0, "q": 3.0}


def test_sensor_archive_lines_resolve_to_counts(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    reading = {"sensor_ts": 1714968000000, "sensor_id": 7, **{f"sensor_{i}": 1 for i in range(12)}}
    rows = [(i, 0, T0 + dt.timedelta(seconds=i), json.dumps({**reading, "sensor_id": 7 + i % 2})) for i in range(5)]
    land(spark, src, "part=1", rows + rows[:1])  # the first row landed twice
    q = jobs.run_sensor_count_archive(read_topic(spark, src), out, ckpt, max_records=1, prefix="counts-",
                                      trigger={"availableNow": True})
    jobs._run(q)
    got = {r.sensor_id: r.msg_no for r in jobs.read_sensor_archive(spark, out).collect()}
    assert got == {7: 3, 8: 2}
    names = [n for d, _, files in os.walk(out) for n in files if not n.startswith((".", "_"))]
    assert names and all(n.startswith("counts-") and n.endswith(".txt") for n in names)


def test_fan_out_stream_routes(spark):
    root = tempfile.mkdtemp(prefix="fan-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    land(spark, os.path.join(src, "trx"), "part=1", payment_rows(0, [payment(0, "a", 5, 1), payment(1, "b", 6, 1.5)]))
    rate = json.dumps({"fx_ts": int((T0 + dt.timedelta(seconds=1.2) - dt.datetime(1970, 1, 1)).total_seconds() * 1000),
                       "fx": "CHF", "fx_target": "EUR", "fx_rate": 0.95})
    late = json.dumps({"fx_ts": 1714968000000 + 7_200_000, "fx": "CHF", "fx_target": "EUR", "fx_rate": 0.9})
    land(spark, os.path.join(src, "fx"), "part=1", [(0, 0, T0, rate), (1, 0, T0, late)])
    q = jobs.run_fan_out(read_topic(spark, os.path.join(src, "trx")), read_topic(spark, os.path.join(src, "fx")),
                         out, ckpt)
    jobs._run(q)
    rows = spark.read.json(out).collect()
    assert sorted((r.route, r.trx_offset) for r in rows) == sorted(
        (route, off) for route in ("json", "flatjson", "csv") for off in (0, 1))


def test_duplicate_alarms_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="dups-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    first = payment_rows(0, [payment(0, "a", 5, 1), payment(1, "a", 5, 2), payment(2, "b", 7, 3)])
    second = payment_rows(10, [payment(10, "a", 5, 4), payment(11, "b", 7, 40), payment(12, "b", 7, 41)])
    land(spark, src, "part=1", first)
    jobs._run(jobs.run_duplicate_alarms(read_topic(spark, src, max_files_per_trigger=1), out, ckpt))
    land(spark, src, "part=2", second)
    jobs._run(jobs.run_duplicate_alarms(read_topic(spark, src, max_files_per_trigger=1), out, ckpt))
    got = sorted(tuple(r) for r in jobs.read_duplicate_alarms(spark, out).collect())
    batch = windows.duplicate_transactions(ingest.payments(spark.createDataFrame(first + second, ENVELOPE)))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert [r.trx_no for r in jobs.read_duplicate_alarms(spark, out).where("cc_id = 'a'").collect()] == [3]


def test_fan_out_stream_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="fan2-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))

    def ms(sec):
        return int((T0 + dt.timedelta(seconds=sec) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    ticks = [(100 + i, 0, T0, json.dumps({"fx_ts": ms(s), "fx": "CHF", "fx_target": "EUR", "fx_rate": 0.9}))
             for i, s in enumerate([0.5, 10.5])]
    land(spark, os.path.join(src, "fx"), "p=1", ticks)
    land(spark, os.path.join(src, "trx"), "p=1", payment_rows(0, [payment(0, "a", 5, 1)]))

    def run():
        jobs._run(jobs.run_fan_out(read_topic(spark, os.path.join(src, "trx")),
                                   read_topic(spark, os.path.join(src, "fx")), out, ckpt))
    run()
    land(spark, os.path.join(src, "trx"), "p=2", payment_rows(5, [payment(5, "b", 6, 11)]))
    run()
    rows = sorted((r.route, r.trx_offset, r.fx_offset) for r in spark.read.json(out).collect())
    assert rows == sorted((route, t, f) for route in ("json", "flatjson", "csv") for t, f in ((0, 100), (5, 101)))


def test_monitor_topics_survive_a_stop(spark):
    """By hand: three payments at one shop under two spellings, the first sent again after the stop."""
    root = tempfile.mkdtemp(prefix="monitor-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    cafe = json.dumps({**json.loads(payment(0, "a", 50, 1)), "shop_name": " Caf\u00e9"})
    decomposed = json.dumps({**json.loads(payment(1, "b", -7.25, 2)), "shop_name": "Cafe\u0301 "})
    land(spark, src, "part=1", payment_rows(0, [cafe, decomposed, None]))
    jobs._run(jobs.run_payment_monitor(read_topic(spark, src), out, ckpt))
    assert jobs.read_payment_monitor(spark, out).where("topic = 'duplicate_alarm'").isEmpty()
    land(spark, src, "part=2", payment_rows(10, [cafe]))
    jobs._run(jobs.run_payment_monitor(read_topic(spark, src), out, ckpt))
    got = {r.topic: r for r in jobs.read_payment_monitor(spark, out).collect()}
    assert len(got) == 3
    assert (got["shop_count"].shop_name, got["shop_count"].trx_no) == ("Caf\u00e9", 3)
    assert (got["card_type_total"].cc_type, got["card_type_total"].trx_no, str(got["card_type_total"].amount_total)) == ("Visa", 3, "92.75")
    assert (got["duplicate_alarm"].cc_id, got["duplicate_alarm"].trx_no) == ("a", 2)
    assert got["duplicate_alarm"].window_start == T0


def test_partition_relay_keeps_messages_with_equal_offsets(spark):
    root = tempfile.mkdtemp(prefix="partitions-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    first = [(0, 0, T0, "same"), (1, 0, T0, "same"), (0, 1, T0, None), (1, 1, T0, "a\nb ")]
    land(spark, src, "part=1", first, jobs.RELAYED)
    start = {1: 1}
    streams.relay_partitions(spark.readStream.schema(jobs.RELAYED).parquet(src), out, start)
    land(spark, src, "part=2", [(0, 2, T0, ""), (1, 2, T0, "same")], jobs.RELAYED)
    rows = streams.relay_partitions(spark.readStream.schema(jobs.RELAYED).parquet(src), out, start)
    assert sorted((r.kafka_partition, r.partition_offset, r.value) for r in rows.collect() if r.value is not None) == [
        (0, 0, "same"), (0, 2, ""), (1, 1, "a\nb "), (1, 2, "same")]
    assert rows.where("value IS NULL").count() == 1
    copy = kafka_copies(rows.where("partition_offset = 1 AND kafka_partition = 1")).first()
    assert copy.partition == 1 and bytes(copy.value) == b"a\nb "
    assert [(h.key, bytes(h.value)) for h in copy.headers] == [("kafka_partition", b"1"), ("partition_offset", b"1")]


def test_keyed_load_over_days_rejects_stored_keys(spark, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    loads = [[(1, "2024-05-06", 1), (2, "2024-05-07", 1)], [(1, "2024-05-06", 2), (3, "2024-05-06", 2), (3, "2024-05-06", 3)],
             [(2, "2024-05-07", 4), (4, "2024-05-08", 4)], []]
    for number, rows in enumerate(loads):
        batch = spark.createDataFrame(rows, "k int, day string, at int").selectExpr("k", "CAST(day AS date) AS day", "at")
        for _ in range(2):  # each batch is repeated
            keyed.insert_new_keys(batch, number, table, rejects, ["k"], ["at"], ["day"])
    assert sorted((r.k, r["at"]) for r in keyed.read_inserted(spark, table).collect()) == [(1, 1), (2, 1), (3, 2), (4, 4)]
    assert sorted((r.k, r["at"], r.reason) for r in keyed.read_inserted(spark, rejects).collect()) == [
        (1, 2, "key already stored"), (2, 4, "key already stored"), (3, 3, "repeated key in batch")]
