"""Reports over a few landed messages, with results worked out by hand. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from feedwork.plans import cases, catalog, payments, sensors
from feedwork.sources.landed import table_path

T0 = dt.datetime(2024, 5, 6, 8)
NINE = T0 + dt.timedelta(hours=1)
ENVELOPE = "msg_offset bigint, kafka_partition int, arrival_ts timestamp, value string"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def ms(seconds):
    return int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def payment(seconds, card, shop, fx, amount):
    return json.dumps({"timestamp": ms(seconds), "cc_id": card, "cc_type": "Visa", "shop_id": shop, "shop_name": f"s{shop}",
                       "fx": fx, "fx_account": "EUR", "amount_orig": amount})


def reading(seconds, sensor, **values):
    return json.dumps({"sensor_ts": ms(seconds), "sensor_id": sensor, **values})


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    paid = payment(0, "a", 1, "CHF", 50)
    channels = {f"sensor_{i}": i * 10 for i in range(12)}
    tables = {
        "payment_feed": (ENVELOPE, [
            (1, 0, at(1), paid), (2, 0, at(75), payment(5, "a", 1, "CHF", 45)), (3, 0, at(10), payment(8, "a", 2, "EUR", 10)),
            (4, 0, at(3590), payment(3600, "b", 1, "CHF", -5)), (5, 0, at(4001), payment(4000, "c", 900, "USD", 20.5)),
            (6, 0, at(20), paid), (7, 0, at(30), "{"), (8, 0, at(31), None)]),
        "chargebacks": ("case_id bigint, msg_offset bigint, reported_ts timestamp, reason string, is_fraud boolean", [
            (1, 2, at(9000), "stolen", True), (2, 2, at(9001), "stolen", True), (3, 4, at(9002), None, False), (4, 7, at(9003), "stolen", True)]),
        "sensor_sites": ("site_id int, site_kind string, country string, city string, lat double, lon double", [
            (1, "shop", "CH", " Genf ", 46.2, 6.1), (2, "shop", "CH", "Bern", 46.9, 7.4), (3, "shop", "CH", None, None, 7.0),
            (4, "shop", "CH", "Nord", 91.0, 7.0), (407, "iot", "CH", "Basel", 47.6, 7.6), (551, "road", "CH", "Chur", 46.8, 9.5)]),
        "fx_feed": (ENVELOPE, [
            (i, 0, at(t), json.dumps({"fx_ts": ms(t), "fx": fx, "fx_target": "EUR", "fx_rate": rate}))
            for i, (t, fx, rate) in enumerate([(-10, "CHF", 1.1), (2, " chf", 1.2), (50, "CHF", "1.0"), (4001, "USD", 0.9)])]),
        "sensor_feed": (ENVELOPE, [(i, 0, at(t), reading(t, 407, **channels)) for i, t in enumerate([0, 60, 1000])]
                        + [(3, 0, at(5), reading(5, 7000, **channels))]),
        "sensor_messages": ("msg_offset bigint, kafka_partition int, arrival_ts timestamp, line string", [
            (i, 0, at(t), f"{ms(t)}, 407, u{i}, {text}") for i, (t, text) in enumerate([(10, "warm"), (50, "hot"), (500, "still here")])]),
        "tag_feed": (ENVELOPE, [
            (i, 0, at(i), json.dumps({"tagname": tag, "val": val, "unit": "x", "ts": at(t).isoformat() + "Z"}))
            for i, (tag, val, t) in enumerate([("Sinusoid", "1.5", 10), ("Sinusoid", "2.5", 50), (" Sinusoid", "3", 120),
                                               ("Sawtooth", "Bad Input", 5), ("Random", "7", 0)])]),
        "relay_log": ("msg_offset bigint, arrival_ts timestamp, committed boolean, line string", [
            (i, at(10 - i), committed, f"msg_id:{n}, Current_time_is:2024-05-06T08:00:00Z")
            for i, (n, committed) in enumerate([(7, True), (7, True), (7, False), (8, True), (9, False)])]),
        "road_feed": ("msg_offset bigint, arrival_ts timestamp, value string", [
            (i, at(i), reading(t, sensor, temp=temp, rain_level=i, visibility_level=90 - i))
            for i, (t, sensor, temp) in enumerate([(0, 551, 4), (0, 551, 9), (60, 551, 6), (4000, 551, 4), (0, 8800, 1)])]),
        "ticket_lines": ("line_id bigint, landed_file string, line_no int, line string", [
            (1, "f", 1, "trxtsd,creditcardid,creditcardtype,shopid,gamename,amount,fx,targetfx,fxtsd,fxrate"),
            (2, "f", 2, "1,a,Visa,1,Cup, 10.10,CHF,EUR,2,1.1\r"), (3, "f", 3, "1,a,Visa,2,Cup ,5,EUR,EUR,2,1"), (4, "f", 4, ""),
            (5, "f", 5, "1,b,Visa,2,Final,7,EUR,EUR,2,1"), (6, "f", 6, "1,b,Visa,900,Final,7,EUR,EUR,2,1"), (7, "f", 7, "1,b,Visa,2,Fi,nal,7,EUR,EUR,2,1")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return folder


GENF, BERN = (46.2, 6.1), (46.9, 7.4)


def rounded(rows):
    """Rows in a fixed order, with numbers of all kinds alike."""
    plain = [tuple(v if v is None or isinstance(v, (str, bool, dt.datetime)) else round(float(v), 9) for v in row) for row in rows]
    return sorted(plain, key=repr)


def test_impossible_travel(spark, landed):
    (lat, lon), (lat0, lon0) = [[math.radians(v) for v in place] for place in (GENF, BERN)]
    distance = 6371 * math.acos(math.sin(lat) * math.sin(lat0) + math.cos(lat) * math.cos(lat0) * math.cos(lon - lon0))
    row = cases.card_impossible_travel(spark, landed).collect()
    assert [(r.msg_offset, r.prev_offset, r.cc_id, r.gap_seconds) for r in row] == [(3, 2, "a", 3.0)]
    assert row[0].distance_km == pytest.approx(distance, rel=1e-6)


def test_sensor_places(spark, landed):
    rows = [r.asDict() for r in sensors.sensor_geo_enrichment(spark, landed).orderBy("msg_offset").collect()]
    assert [r["msg_offset"] for r in rows] == [0, 1, 2]
    assert {(r["city"], r["pressure"], r["torsion"]) for r in rows} == {("Basel", 0, 10)}
