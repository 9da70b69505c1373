"""Learned jobs and JSON envelopes: held-out accuracy, nearest-centre labels, exact round trips."""

import datetime as dt
import json
import os
import random
from feedwork.plans import payments


def test_result_envelope_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    env = payments.result_json_envelope(spark, base, type_label="alerts")
    alerts = {(r.window_start, r.cc_id): r.trx_no for r in payments.card_fraud_alerts(spark, base).collect()}
    rows = env.collect()
    assert len(rows) == len(alerts)
    for r in rows:
        d = json.loads(r.json)
        assert list(d)[0] == "type" and d["type"] == "alerts"
        assert d["cc_id"] == r.cc_id and d["trx_no"] == alerts[(r.window_start, r.cc_id)]
        assert d["window_start"] == int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
