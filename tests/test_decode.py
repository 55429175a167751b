"""Decoding of irregular transaction and alert payloads."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from payscreen.functions import codec
from payscreen.functions.codec import decode_alerts, decode_transactions, decode_transactions_checked, encode_alerts
from payscreen.functions.text import plain_number_text
from payscreen.functions.timeparse import parse_event_time

UTC = dt.timezone.utc


def _raw(spark, payloads):
    rows = [(i, bytearray(p if isinstance(p, bytes) else p.encode("utf-8"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_offset long, value binary").withColumns(
        {"kafka_partition": F.lit(0), "broker_time": F.lit(None).cast("timestamp")}
    )


def test_irregular_payloads_never_fail(spark):
    # Made-up payloads for the test, including deliberately broken ones.
    payloads = [
        "not json", '{"user_id": "u1", "amo', "", "{}", "null", '[{"user_id": "u1"}]',
        '{"USER_ID": "x"}', '{"user_id": 7, "amount": 2}', '{"user_id": "a", "amount": "2.5"}',
        '{"user_id": "a", "amount": "NaN"}', '{"user_id": "a", "amount": NaN, "extra": {"k": 1}}',
        b'{"user_id": "a\xffb", "amount": 3}', b"\xff\xfe garbage",
        '{\n  "user_id": "pretty",\n  "amount": 12.5\n}',
    ]
    rows = {r.kafka_offset: r for r in decode_transactions_checked(_raw(spark, payloads), keep=("kafka_offset",)).collect()}
    assert len(rows) == len(payloads)
    for i in (0, 1, 2, 4, 5, 12):
        assert rows[i].user_id is None and rows[i].amount is None and not rows[i].is_object
    assert rows[3].is_object and rows[3].user_id is None
    assert rows[6].user_id is None and rows[6].is_object
    assert rows[7].user_id == "7" and rows[7].amount == 2.0
    assert rows[8].user_id == "a" and rows[8].amount is None and rows[8].is_object
    assert math.isnan(rows[9].amount) and math.isnan(rows[10].amount)
    assert rows[11].user_id == "a��b" or rows[11].user_id == "a�b"
    assert rows[11].amount == 3.0
    assert rows[13].user_id == "pretty" and rows[13].amount == 12.5


def test_event_time_parsing(spark):
    cases = {
        "2025-06-04T10:12:33.123456": dt.datetime(2025, 6, 4, 10, 12, 33, 123456),
        "2025-06-04T10:12:33+02:00": dt.datetime(2025, 6, 4, 8, 12, 33),
        "2025-06-04T10:12:33-05:00": dt.datetime(2025, 6, 4, 15, 12, 33),
        "2025-06-04T10:12:33Z": dt.datetime(2025, 6, 4, 10, 12, 33),
        "2025-06-04 10:12:33": dt.datetime(2025, 6, 4, 10, 12, 33),
        "2025-06-04T10:12:33.123": dt.datetime(2025, 6, 4, 10, 12, 33, 123000),
        "2025-06-04": dt.datetime(2025, 6, 4),
        "1772446358": None, "x": None, "": None, "not-a-time": None, "04/06/2025": None,
        "2025": None, "2025-6-4": None, "2025-02-30T00:00:00": None, "2025-06-04T10:12:33.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_event_time(F.col("s")).alias("t"))
    got = {r.s: r.t for r in df.collect()}
    for text, want in cases.items():
        assert got[text] == want, text


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(F.unix_micros(parse_event_time(F.lit("2025-06-04T10:12:33"))).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == int(dt.datetime(2025, 6, 4, 10, 12, 33, tzinfo=UTC).timestamp() * 1_000_000)


def test_plain_number_text(spark):
    cases = {1500.0: "1500", 1000.01: "1000.01", 1e7: "10000000", 2.5e7: "25000000", 12345678.9: "12345678.9",
             float("nan"): "NaN", -43.53: "-43.53", 0.0001: "0.0001", 5.0: "5", 123456789.12: "123456789.12",
             1e21: "1000000000000000000000", -2.5e7: "-25000000", 0.5: "0.5"}
    df = spark.createDataFrame([(k,) for k in cases], "a double").select("a", plain_number_text(F.col("a")).alias("s"))
    for r in df.collect():
        key = next(k for k in cases if (k == r.a) or (math.isnan(k) and math.isnan(r.a)))
        assert r.s == cases[key]


def test_alert_roundtrip_keeps_fields_and_cuts_to_millis(spark):
    schema = ("user_id string, transaction_id string, amount double, currency string, timestamp string, location string,"
              " method string, event_time timestamp, fraud_type string, reason string, window_start timestamp,"
              " count bigint, location_count bigint, country_count bigint, alert_time timestamp")
    t = dt.datetime(2026, 3, 4, 10, 12, 33, 123456)
    rows = [
        ("u1", "t-1", float("nan"), "EUR", "2026-03-04T10:12:33.123456", 'Café "x"', "paypal", t, "high_value",
         "High amount: $NaN", None, None, None, None, t),
        ("u2", None, None, None, None, None, None, None, "high_frequency", "Multiple transactions: 4 in 1 minute",
         dt.datetime(2026, 3, 4, 10, 12), 4, None, None, dt.datetime(2026, 3, 4, 10, 13)),
    ]
    alerts = spark.createDataFrame(rows, schema)
    encoded = encode_alerts(alerts)
    texts = [r.value.decode() for r in encoded.collect()]
    assert '"event_time":"2026-03-04T10:12:33.123Z"' in texts[0]
    assert "alert_time" not in texts[0] and "window_start" not in texts[0]
    assert texts[1].startswith('{"user_id":"u2","fraud_type":"high_frequency"')
    back = decode_alerts(encoded.withColumns({"kafka_partition": F.lit(0), "kafka_offset": F.lit(0), "broker_time": F.lit(None).cast("timestamp")}))
    got = sorted(back.collect(), key=lambda r: r.user_id)
    assert math.isnan(got[0].amount) and got[0].location == 'Café "x"'
    assert got[0].event_time == dt.datetime(2026, 3, 4, 10, 12, 33, 123000)
    assert got[0].alert_time == got[0].event_time
    assert got[1].alert_time == dt.datetime(2026, 3, 4, 10, 13) and got[1]["count"] == 4


def test_documented_sample_decodes_and_raises_no_alert(spark):
    from payscreen.operators import rules

    sample = ('{"user_id": "u1234", "transaction_id": "t-001", "amount": 185.20, "currency": "EUR", '
              '"timestamp": "2025-06-04T10:12:33Z", "location": "Paris", "method": "credit_card"}')
    tx = decode_transactions(_raw(spark, [sample]))
    row = tx.first()
    assert (row.user_id, row.amount, row.event_time) == ("u1234", 185.2, dt.datetime(2025, 6, 4, 10, 12, 33))
    lookup = spark.createDataFrame([("Paris", "FR")], "location string, country string")
    assert rules.screen(tx, lookup).count() == 0


def test_only_one_strict_json_object_is_decoded(spark):
    # Made-up payloads, most of them broken on purpose.
    cases = {
        """{'user_id':'u1','amount':5}""": None,
        '{"user_id":"u1","amount":5}]': None,
        '{"user_id":"u1","amount":5}] and more': None,
        '{"user_id":"u1"},{"user_id":"u2"}': None,
        '[{"user_id":"u1"}]': None,
        '{"user_id":01}': None,
        "{}": (None, None, None),
        '{"transaction_id":1.10,"user_id":1e3,"amount":1.50}': ("1e3", "1.10", 1.5),
        '{"user_id" : -0.0 , "note":"say \\"user_id\\":7, twice","transaction_id":12}': ("-0.0", "12", None),
        '{"user_id":"5","nested":{"user_id":6}}': ("5", None, None),
    }
    raw = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(cases)], "n int, value binary")
    for decode in (codec.decode_transactions, codec.decode_alerts):
        got = {r.n: (r.user_id, r.transaction_id, r.amount) for r in decode(raw, keep=("n",)).collect()}
        assert got == {i: want or (None, None, None) for i, want in enumerate(cases.values())}
    objects = codec.decode_transactions_checked(raw, keep=("n",)).where("is_object").count()
    assert objects == sum(want is not None for want in cases.values())
