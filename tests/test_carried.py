"""Jobs that carry open work between micro-batches, over several files and restarts. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwork.operators import ingest
from feedwork.streaming import payments as jobs
from feedwork.streaming.carried import end_feed
from feedwork.streaming.topics import ENVELOPE, kafka_copies, kafka_originals, read_topic

T0 = dt.datetime(2024, 5, 6, 4, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)


def ms(time):
    return (time - EPOCH) // dt.timedelta(milliseconds=1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def payment(card, amount, time, shop=1, fx="CHF", account="EUR"):
    return json.dumps({"timestamp": ms(time), "cc_id": card, "cc_type": "Visa", "shop_id": shop, "shop_name": f"s{shop}",
                       "fx": fx, "fx_account": account, "amount_orig": amount})


def tick(fx, target, rate, time):
    return json.dumps({"timestamp": ms(time), "fx": fx, "fx_target": target, "fx_rate": rate})


def in_files(spark, rows, folder, files):
    """``(arrival, value)`` rows landed as a topic in arrival order, in so many files."""
    size = -(-len(rows) // files)
    for i in range(0, len(rows), size):
        part = [(i + j, j % 2, arrival, value) for j, (arrival, value) in enumerate(rows[i:i + size])]
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        yield part


def run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def over_files(spark, rows, start, files=3, ends=True):
    """Runs ``start(stream, out)`` after each file has landed and once more at the feed's end; returns ``out`` and the messages."""
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    landed = []
    for part in in_files(spark, rows, folder, files):
        landed += part
        run(lambda: start(read_topic(spark, folder, max_files_per_trigger=1), out))
    if ends:
        end_feed(spark, out)
    for _ in range(2):  # the second run finds nothing new
        run(lambda: start(read_topic(spark, folder, max_files_per_trigger=1), out))
    return out, landed


@pytest.fixture(scope="module")
def feed():
    """Two hours of payments, up to 20 minutes late, with one dated far ahead and some malformed."""
    rnd = random.Random(4)
    rows = []
    for i in range(400):
        arrival = at(i * 18)
        time = at(i * 18 - rnd.choice([0, 1, 5, 30, 700, 1200]))
        rows.append((arrival, payment(f"c{rnd.randint(0, 3)}", rnd.choice([12.5, 40, 99.99, -40]), time, rnd.randint(1, 3),
                                      rnd.choice(["CHF", "EUR"]))))
    rows[5] = (rows[5][0], payment("c1", 50, dt.datetime(2099, 1, 1), 2))
    rows[9] = (rows[9][0], "{")
    return rows


def parsed(landed):
    for offset, _, arrival, value in sorted(landed, key=lambda r: (r[2], r[0])):
        if value and value != "{":
            p = json.loads(value)
            yield offset, arrival, EPOCH + dt.timedelta(milliseconds=p["timestamp"]), p


def test_each_alert_is_published_once_with_its_final_count(spark, feed):
    rows = feed[:200] + [(at(3600), payment("c9", 50, at(3590 + i))) for i in range(3)] + feed[200:]
    out, landed = over_files(spark, rows, lambda stream, out: jobs.run_fraud_alerts(stream, out))
    large = Counter((EPOCH + dt.timedelta(seconds=(time - EPOCH) // dt.timedelta(seconds=30) * 30), p["cc_id"])
                    for _, _, time, p in parsed(landed) if p["amount_orig"] >= 40)
    got = [(r.window_start, r.cc_id, r.trx_no) for r in jobs.read_fraud_alerts(spark, out).collect()]
    assert sorted(got) == sorted((*key, n) for key, n in large.items() if n > 1)
    message = json.loads(jobs.read_fraud_alerts(spark, out).where("cc_id = 'c9'").first().value)
    assert message["type"] == "result_card_fraud_alerts" and message["cc_id"] == "c9"


def test_a_stop_closes_no_window(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for part in in_files(spark, [(at(0), payment("a", 50, at(0))), (at(9), payment("a", 50, at(9)))], folder, 2):
        run(lambda: jobs.run_fraud_alerts(read_topic(spark, folder), out))
        assert jobs.read_fraud_alerts(spark, out).isEmpty()
    end_feed(spark, out)
    run(lambda: jobs.run_fraud_alerts(read_topic(spark, folder), out))
    assert [r.trx_no for r in jobs.read_fraud_alerts(spark, out).collect()] == [2]


@pytest.mark.parametrize("files", [1, 4])
def test_shop_totals_and_corrections_follow_the_clock_not_the_batches(spark, feed, files):
    out, landed = over_files(spark, feed, lambda stream, out: jobs.run_shop_totals(stream, out), files)
    want, clock = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)]), None
    for _, arrival, time, p in parsed(landed):
        window = time.replace(second=0, microsecond=0)
        late = clock is not None and window + dt.timedelta(minutes=11) <= clock
        row = want[p["shop_id"], window]
        row[2 * late] += 1
        row[2 * late + 1] += Decimal(str(p["amount_orig"]))
        clock = min(time, arrival) if clock is None else max(clock, min(time, arrival))
    got = {(r.shop_id, r.window_start): [r.trx_no, r.amount_total, r.late_no, r.late_total]
           for r in jobs.read_shop_totals(spark, out).collect()}
    assert got == dict(want) and any(row[2] for row in got.values())


def test_payments_are_converted_once_with_rates_that_come_later(spark, feed):
    rnd = random.Random(8)
    ticks = [(at(i * 60), tick("CHF", rnd.choice(["EUR", "USD"]), 1 + i / 100, at(i * 60 - rnd.choice([0, 50, 900])))) for i in range(110)]
    fx, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    folder, landed, rates = tempfile.mkdtemp(), [], []
    payment_files, rate_files = in_files(spark, feed, folder, 3), in_files(spark, ticks, fx, 2)
    for files, kept in ((payment_files, landed), (payment_files, landed), (rate_files, rates), (rate_files, rates), (payment_files, landed)):
        kept += next(files)
        spark.createDataFrame([], ENVELOPE).write.mode("ignore").parquet(fx)
        run(lambda: jobs.run_conversions(read_topic(spark, folder), read_topic(spark, fx), out))
    end_feed(spark, out)
    run(lambda: jobs.run_conversions(read_topic(spark, folder), read_topic(spark, fx), out))
    want = {}
    for offset, _, time, p in parsed(landed):
        known = [(json.loads(v)["timestamp"], o, json.loads(v)["fx_rate"]) for o, _, _, v in rates
                 if json.loads(v)["fx"] == p["fx"] and json.loads(v)["fx_target"] == "EUR" and json.loads(v)["timestamp"] <= ms(time)]
        want[offset] = (None, 1.0) if p["fx"] == "EUR" else max(known)[1:] if known else (None, None)
    got = [(r.msg_offset, (r.fx_offset, r.fx_rate)) for r in jobs.read_conversions(spark, out).collect()]
    assert dict(got) == want and len(got) == len(want)


def test_traces_go_on_after_a_restart(spark, feed):
    out, landed = over_files(spark, feed, lambda stream, out: jobs.run_trace(ingest.payments(stream), "shop_name", out, "trace", "shop_id"))
    had, want = Counter(), {}
    for offset, _, _, p in parsed(landed):
        had[p["shop_name"]] += 1
        want[offset] = (had[p["shop_name"]], had[p["shop_name"]] * p["shop_id"])
    rows = jobs.read_trace(spark, out).collect()
    assert {r.msg_offset: (r.run_count, r.run_sum) for r in rows} == want and len(rows) == len(want)


def test_archive_files_have_their_size_and_replay(spark, feed):
    rows = feed[:100] + [(at(1800), None), (at(1801), ""), (at(1802), "é" * 900)] + feed[100:120]
    out, landed = over_files(spark, rows, lambda stream, out: jobs.run_archive(stream, out, max_bytes=1000))
    want = {}
    for partition in (0, 1):
        done = 0
        for offset, _, _, value in sorted((r for r in landed if r[1] == partition), key=lambda r: (r[2], r[0])):
            want.setdefault((partition, done // 1000), []).append((offset, value))
            done += len((value or "").encode())
    found = defaultdict(list)
    for r in jobs.read_archive(spark, out).withColumn("file", F.input_file_name()).orderBy("arrival_ts", "msg_offset").collect():
        found[r.kafka_partition, r.file_no].append((r.msg_offset, r.value, r.file))
    assert {key: [row[:2] for row in rows] for key, rows in found.items()} == want
    assert all(len({row[2] for row in rows}) == 1 for rows in found.values())
    manifest = {(r.kafka_partition, r.file_no): (r.messages, r.first_offset, r.last_offset) for r in jobs.archive_manifest(spark, out).collect()}
    assert manifest == {key: (len(rows), rows[0][0], rows[-1][0]) for key, rows in want.items()}


def test_repeated_deliveries_count_once(spark, feed):
    schema = "kafka_partition int, partition_offset bigint, arrival_ts timestamp, value string"
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    messages = [(i % 3, i // 3, arrival, value) for i, (arrival, value) in enumerate(feed[:200])]
    again = [m for m in messages if m[1] % 10 == 0]
    for part in (messages[:90], messages[90:] + messages[95:99], again):
        spark.createDataFrame(part, schema).write.mode("append").parquet(folder)
        run(lambda: jobs.run_card_spending(spark.readStream.schema(schema).parquet(folder), out))
    want = defaultdict(lambda: [0, Decimal(0), 0])
    for n, part in ((1, messages), (0, messages[95:99] + again)):
        for _, _, _, value in part:
            if value != "{":
                p = json.loads(value)
                row = want[p["cc_id"], p["fx"]]
                row[0] += n
                row[1] += n * Decimal(str(p["amount_orig"]))
                row[2] += 1 - n
    assert {(r.cc_id, r.fx): [r.payments, r.spent, r.repeats] for r in jobs.read_card_spending(spark, out).collect()} == dict(want)


def test_source_positions_travel_as_headers(spark):
    sent = kafka_copies(spark.createDataFrame([(3, 17, "a"), (0, 2, None)], "kafka_partition int, partition_offset bigint, value string"))
    read = kafka_originals(sent.withColumn("timestamp", F.lit(T0)))
    assert sorted((r.kafka_partition, r.partition_offset, r.value) for r in read.collect()) == [(0, 2, None), (3, 17, "a")]
