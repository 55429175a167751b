"""Boundaries of the four rules, on small made-up payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from payscreen.functions.timeparse import with_event_time
from payscreen.operators import rules

BASE = dt.datetime(2025, 6, 4, 10, 0)
SCHEMA = "user_id string, transaction_id string, amount double, currency string, timestamp string, location string, method string"


def _tx(spark, rows):
    """rows: (user, amount, seconds after 10:00 or text, location)."""
    out = []
    for i, (user, amount, at, location) in enumerate(rows):
        text = at if isinstance(at, str) else (BASE + dt.timedelta(seconds=at)).isoformat(timespec="microseconds")
        out.append((user, f"t-{i}", amount, "EUR", text, location, "credit_card"))
    return with_event_time(spark.createDataFrame(out, SCHEMA))


def _lookup(spark):
    return spark.createDataFrame(
        [("Paris", "FR"), ("Lyon", "FR"), ("Nice", "FR"), ("Rome", "IT"), ("Oslo", "NO")], "location string, country string"
    )


def _windowed(df, metric):
    return {(r.user_id, r.window_start.strftime("%H:%M")): r[metric] for r in df.collect()}


def test_rule_boundaries(spark):
    rows = [
        ("u01", 1000.0, 0, "Paris"), ("u02", 1000.01, 0, "Paris"), ("u03", None, 0, "Paris"), ("u04", float("nan"), 0, "Paris"),
        *[("u05", 10.0, s, "Paris") for s in (0, 20, 40)],
        *[("u06", 10.0, s, "Paris") for s in (0, 20, 40, 59.999999)],
        *[("u07", 10.0, s, "Paris") for s in (58, 59, 60, 61)],
        *[("u08", 2000.0, 65, "Paris") for _ in range(4)],
        ("u09", 10.0, 0, "Paris"), ("u09", 10.0, 120, "Rome"),
        ("u10", 10.0, 300, "Paris"), ("u10", 10.0, 420, "Lyon"), ("u10", 10.0, 599, "Nice"),
        ("u11", 10.0, 240, "Paris"), ("u11", 10.0, 299, "Rome"), ("u11", 10.0, 300, "Oslo"),
        ("u12", 10.0, 0, "Paris"), ("u12", 10.0, 60, "Lyon"), ("u12", 10.0, 120, None),
        ("u13", 10.0, 0, "Paris"), ("u13", 10.0, 60, "paris"), ("u13", 10.0, 120, "PARIS"),
        *[(None, 10.0, s, "Paris") for s in (1, 2, 3, 4)],
        *[("u15", 2000.0, "bad", loc) for loc in ("Paris", "Lyon", "Rome", "Oslo")],
        *[("u16", 1500.0, s, loc) for s, loc in zip((1, 2, 3, 4), ("Paris", "Lyon", "Rome", "Oslo"))],
    ]
    tx = _tx(spark, rows)
    hv = [r.user_id for r in rules.high_value(tx).collect()]
    assert sorted(hv) == sorted(["u02", "u04"] + ["u08"] * 4 + ["u15"] * 4 + ["u16"] * 4)
    assert _windowed(rules.high_frequency(tx), "count") == {("u06", "10:00"): 4, ("u08", "10:01"): 4, (None, "10:00"): 4, ("u16", "10:00"): 4}
    assert _windowed(rules.location_anomaly(tx), "location_count") == {("u10", "10:05"): 3, ("u13", "10:00"): 3, ("u16", "10:00"): 4}
    assert _windowed(rules.country_anomaly(tx, _lookup(spark)), "country_count") == {
        ("u09", "10:00"): 2, ("u11", "10:00"): 2, ("u16", "10:00"): 3}


def test_reason_texts(spark):
    tx = _tx(spark, [("u", a, 0, "Paris") for a in (1500.0, 1000.01, 1e7, 2.5e7, float("nan"))])
    reasons = sorted(r.reason for r in rules.high_value(tx).collect())
    assert reasons == sorted(["High amount: $1500.0", "High amount: $1000.01", "High amount: $1.0E7",
                              "High amount: $2.5E7", "High amount: $NaN"])


def test_screen_combines_all_rules(spark):
    rows = [("u16", 1500.0, s, loc) for s, loc in zip((1, 2, 3, 4), ("Paris", "Lyon", "Rome", "Oslo"))]
    out = rules.screen(_tx(spark, rows), _lookup(spark))
    assert out.columns == list(rules.COMBINED_ALERT_COLUMNS)
    kinds = sorted(r.fraud_type for r in out.collect())
    assert kinds == ["country_anomaly", "high_frequency"] + ["high_value"] * 4 + ["location_anomaly"]
    end = {r.fraud_type: r.alert_time for r in out.where(F.col("window_start").isNotNull()).collect()}
    assert end["high_frequency"] == BASE + dt.timedelta(minutes=1)
    assert end["location_anomaly"] == BASE + dt.timedelta(minutes=5)


def test_raising_a_threshold_never_adds_alerts(spark, data_root):
    from payscreen.sources import tables

    tx = tables.payments(spark, f"{data_root}/sf0.001")
    counts = [rules.high_frequency(tx, above=a).count() for a in (2, 3, 4)]
    assert counts == sorted(counts, reverse=True)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from payscreen.sources import tables

    tx = tables.payments(spark, f"{data_root}/sf0.001")
    lookup = tables.city_countries(spark, f"{data_root}/sf0.001")
    a = rules.screen(tx, lookup)
    b = rules.screen(tx.repartition(7, "transaction_id"), lookup)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
