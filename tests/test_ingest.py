"""Ingestion of every feed: good rows, each kind of bad row, and the three error modes."""

# All payment, rate, sensor, tag, relay and ticket messages in this module are made up for the test.

import json

import pytest
from pyspark.sql import functions as F

from conftest import envelope_rows
from feedwork.operators import ingest


def pay(**kw):
    base = {"timestamp": 1714968000000, "cc_id": "5000-0000-0000-0001", "cc_type": "Visa", "shop_id": 17,
            "shop_name": "Kiosk", "fx": "CHF", "fx_account": "EUR", "amount_orig": 12.5}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v != "__drop__"})


def test_payment_rows_ok_and_bad(spark):
    values = [
        pay(),                                  # ok
        pay(amount_orig="40.01", timestamp="1714968000001"),  # quoted numbers are fine
        pay(note="x" * 3000),                   # extra field ignored
        pay(cc_type=None),                      # JSON null -> bad
        pay(fx="__drop__"),                     # missing -> bad
        pay(amount_orig="abc"),                 # not a number -> bad
        pay(shop_id=1.5),                       # not an integer -> bad
        pay() + "}",                            # text after the object -> bad
        pay()[:40],                             # truncated -> bad
        "not json",
        "",
        None,
        "[1, 2]",
    ]
    out = ingest.parse_payments(envelope_rows(spark, values)).orderBy("msg_offset").collect()
    assert [r.status for r in out] == ["ok", "ok", "ok"] + ["bad"] * 10
    assert str(out[1].amount_orig) == "40.01" and out[1].ts_ms == 1714968000001
    assert out[0].fx_pair == "CHF_EUR"
    assert all(r.raw is None for r in out[:3]) and out[3].raw is not None
    assert all(r.cc_id is None for r in out[3:])


def test_payment_modes(spark):
    raw = envelope_rows(spark, [pay(), "broken"])
    assert ingest.ingest_transactions(raw, "drop").count() == 1
    assert ingest.ingest_transactions(raw, "quarantine").count() == 2
    with pytest.raises(Exception, match="bad payment"):
        ingest.ingest_transactions(raw, "fail").collect()
    with pytest.raises(ValueError):
        ingest.ingest_transactions(raw, "ignore")


def test_rates_time_field_and_codes(spark):
    values = [json.dumps({"fx_ts": 5, "timestamp": 9, "fx": " usd", "fx_target": "chf ", "fx_rate": "0.9"}),
              json.dumps({"timestamp": 7, "fx": "EUR", "fx_target": "CHF", "fx_rate": 1.1}),
              json.dumps({"fx_ts": None, "timestamp": 8, "fx": "EUR", "fx_target": "CHF", "fx_rate": 1.1}),
              json.dumps({"fx": "EUR", "fx_target": "CHF", "fx_rate": 1.1}),
              json.dumps({"timestamp": 7, "fx": "EUR", "fx_target": "CHF", "fx_rate": "NaN"})]
    out = ingest.ingest_rates(envelope_rows(spark, values)).orderBy("msg_offset").collect()
    assert [(r.fx_ms, r.fx, r.fx_target, r.fx_rate) for r in out] == [
        (5, "USD", "CHF", 0.9), (7, "EUR", "CHF", 1.1), (8, "EUR", "CHF", 1.1)]


def test_sensor_channels_must_be_json_integers(spark):
    good = {"sensor_ts": 1, "sensor_id": 7, **{f"sensor_{i}": i for i in range(12)}}
    values = [json.dumps(good), json.dumps({**good, "sensor_3": "3"}), json.dumps({**good, "sensor_4": "NaN"}),
              json.dumps({**good, "sensor_5": None}), json.dumps({k: v for k, v in good.items() if k != "sensor_6"})]
    raw = envelope_rows(spark, values)
    dup = raw.limit(1)
    out = ingest.sensors(raw.unionByName(dup))
    assert out.count() == 1


def test_csv_messages(spark):
    lines = ["  1714968000000, 412, u-1, Pump restart, code 3 #1\r", "1714968000000, s412, u-2, x",
             "1714968000000, 412, u-3", "", "1714968000000,412,u-4,hello"]
    raw = envelope_rows(spark, lines).withColumnRenamed("value", "line")
    out = ingest.ingest_csv_messages(raw).orderBy("msg_offset").collect()
    assert [(r.unixtsd, r.sensor_id, r.uuid, r.message) for r in out] == [
        (1714968000000, 412, "u-1", "Pump restart"), (1714968000000, 412, "u-4", "hello")]


def test_relay_lines(spark):
    lines = ["msg_id:5, Current_time_is:2024-05-06T05:00:03.654Z", "msg_id=6,   Current_time_is:2024-05-06T05:00:04Z",
             "msg_id:7 Current_time_is:2024-05-06T05:00:05Z", "msg:8, Current_time_is:x"]
    raw = envelope_rows(spark, lines).select("msg_offset", "arrival_ts", F.lit(True).alias("committed"),
                                             F.col("value").alias("line"))
    out = ingest.parse_relay_lines(raw).orderBy("msg_offset").collect()
    assert [r.status for r in out] == ["ok", "ok", "bad", "bad"]
    assert out[1].msg_id == 6 and out[1].current_time == "2024-05-06T05:00:04Z"
    assert out[2].reason == "no comma"


def test_tag_values_and_times(spark):
    values = [json.dumps({"val": "0.5", "tagname": "Sinusoid", "unit": "u", "ts": "2024-05-06T17:09:39+02:00"}),
              json.dumps({"val": "Bad Input", "tagname": "Sinusoid", "ts": "2024-05-06T15:00:00.250Z"}),
              json.dumps({"val": 1.25, "tagname": " Sawtooth", "ts": "2024/05/06 15:00:00Z"}),
              json.dumps({"val": "", "tagname": "x"})]
    out = ingest.ingest_tags(envelope_rows(spark, values)).orderBy("msg_offset").collect()
    assert len(out) == 3
    assert out[0].val == 0.5 and str(out[0].ts) == "2024-05-06 15:09:39"
    assert out[1].val is None and out[1].ts is not None
    assert out[2].val == 1.25 and out[2].ts is None and out[2].tagname == " Sawtooth"


def test_ticket_lines(spark):
    lines = ["trxtsd,creditcardid,creditcardtype,shopid,gamename,amount,fx,targetfx,fxtsd,fxrate",
             "1,5000-1, Visa ,17,A v B, 12.50,CHF ,EUR,2,1.1\r",
             "1,5000-1,Visa,17,Lakeside, Reserve v B,12.50,CHF,EUR,2,1.1",
             "1,5000-1,Visa,17,A v B,12.50,CHF,EUR,2",
             "", None]
    raw = spark.createDataFrame([(i, "f.csv", i + 1, l) for i, l in enumerate(lines)],
                                "line_id bigint, landed_file string, line_no int, line string")
    parsed = ingest.parse_ticket_lines(raw).orderBy("line_id").collect()
    assert [r.status for r in parsed] == ["skipped", "ok", "bad", "bad", "skipped", "skipped"]
    ok = parsed[1]
    assert (ok.creditcardtype, ok.fx, ok.amount, ok.gamename) == ("Visa", "CHF", 12.5, "A v B")


def test_conform_record_against_record_schema(spark):
    # a made-up record schema in the Avro layout
    avsc = {"type": "record", "name": "reading", "fields": [
        {"name": "sensor_ts", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "sensor_id", "type": "int"}, {"name": "temp", "type": "int"},
        {"name": "city", "type": ["null", "string"]}]}
    values = [json.dumps({"sensor_ts": 1714968000000, "sensor_id": 5, "temp": 3, "city": "X"}),
              json.dumps({"sensor_ts": 1714968000000, "sensor_id": 5, "temp": 3}),
              json.dumps({"sensor_ts": 1714968000000, "sensor_id": 5, "temp": "3"}),
              json.dumps({"sensor_id": 5, "temp": 3}), "{bad"]
    out = ingest.conform_record(envelope_rows(spark, values), avsc).orderBy("msg_offset").collect()
    assert [r.status for r in out] == ["ok", "ok", "failed", "failed", "failed"]
    assert str(out[0].sensor_ts) == "2024-05-06 04:00:00" and out[1].city is None
    assert out[2].raw is not None and out[2].temp is None


def test_ingest_json_keeps_payload(spark):
    from pyspark.sql import types as T
    values = ['{"fx": "CHF", "extra": [1, 2]}', "oops", None]
    out = ingest.ingest_json(envelope_rows(spark, values), {"fx": T.StringType()}).collect()
    assert [(r.fx, r.value) for r in out] == [("CHF", '{"fx": "CHF", "extra": [1, 2]}')]
