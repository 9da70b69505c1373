"""Rejected messages are stored aside, whole, while the typed rows go on."""

from conftest import envelope_rows
from feedwork.plans import payments, relay, sensors
from feedwork.session import run_database, run_dir

# made up for the test: one good message of each feed and several broken ones
PAYMENT = ('{"timestamp": 1714968000000, "cc_id": "5123-0000-0000-0000", "cc_type": "Visa", "shop_id": 3, '
           '"shop_name": "Kiosk", "fx": "CHF", "fx_account": "EUR", "amount_orig": 12.5}')
CHANNELS = ", ".join(f'"sensor_{i}": {i}' for i in range(12))
READING = f'{{"sensor_ts": 1714968000000, "sensor_id": 407, {CHANNELS}}}'
ROAD = '{"sensor_ts": 1714968000000, "sensor_id": 550, "temp": 4, "rain_level": 1, "visibility_level": 9}'


def landed(spark, table, rows) -> str:
    base = run_dir(spark, "landed")
    rows.write.parquet(f"{base}/{table}.parquet")
    return base


def kept_aside(spark, name, *cols):
    return sorted(tuple(r) for r in spark.table(f"{name}_quarantine").select("msg_offset", *cols).collect())


def test_payments(spark):
    bad = ['{"timestamp": 1', PAYMENT.replace("12.5", '"much"'), None]
    base = landed(spark, "payment_feed", envelope_rows(spark, [PAYMENT, *bad]))
    db, _ = run_database(spark, "quarantine")
    out = {r.msg_offset: r.status for r in payments.payment_ingest(spark, base, database=db).collect()}
    assert out == {0: "ok", 1: "bad", 2: "bad", 3: "bad"}
    aside = kept_aside(spark, f"{db}.payments", "raw", "reason")
    assert [r[1] for r in aside] == bad
    assert [r[2] for r in aside[1:]] == ["amount_orig is not a number", "null value"]


def test_sensor_readings(spark):
    bad = READING.replace('"sensor_3": 3', '"sensor_3": "NaN"')
    base = landed(spark, "sensor_feed", envelope_rows(spark, [READING, bad]).union(envelope_rows(spark, [READING])))
    db, _ = run_database(spark, "quarantine")
    assert [r.msg_offset for r in sensors.sensor_ingest(spark, base, database=db).collect()] == [0]
    assert kept_aside(spark, f"{db}.readings", "raw") == [(1, bad)]


def test_relay_lines(spark):
    lines = ["msg_id:7, Current_time_is:2024-05-06T04:00:00Z", "msg_id:8", "msg:9, Current_time_is:x"]
    rows = envelope_rows(spark, lines).selectExpr("msg_offset", "arrival_ts", "true AS committed", "value AS line")
    base = landed(spark, "relay_log", rows)
    db, _ = run_database(spark, "quarantine")
    assert [r.msg_id for r in relay.relay_line_parse(spark, base, database=db).collect()] == [7]
    assert kept_aside(spark, f"{db}.relay_lines", "reason", "raw") == [
        (1, "no comma", lines[1]), (2, "unexpected shape", lines[2])]
