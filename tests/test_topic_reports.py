"""Reports over the landed topics, checked against brute force in pandas."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from payscreen.plans import feed, reports, screening
from tests.compare import assert_same_rows
from tests.reference_decode import decode_alert, decode_transaction, parse_object

FOLDERS = ["sf0.01", "odd"]


NULL_KEY = "<null group>"


def _frame(recs):
    """Records as object columns, so that null and NaN stay apart."""
    if not recs:
        return pd.DataFrame()
    return pd.DataFrame({k: pd.Series([r[k] for r in recs], dtype=object) for k in recs[0]})


def _events(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/payment_events.parquet").collect()
    recs = []
    for r in rows:
        d = decode_transaction(r.value)
        d.update(kafka_partition=r.kafka_partition, kafka_offset=r.kafka_offset, broker_time=r.broker_time,
                 is_object=parse_object(r.value) is not None, raw=None if r.value is None else bytes(r.value))
        recs.append(d)
    return _frame(recs)


def _alerts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/alert_messages.parquet").collect()
    recs = []
    for r in rows:
        d = decode_alert(r.value)
        d.update(kafka_partition=r.kafka_partition, kafka_offset=r.kafka_offset, broker_time=r.broker_time,
                 raw=None if r.value is None else bytes(r.value))
        recs.append(d)
    return _frame(recs)


def _hour(ts):
    return ts.floor("h") if ts is not None and not pd.isna(ts) else None


def _dir(data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder}")
    return d


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_payment_volume(spark, data_root, folder):
    d = _dir(data_root, folder)
    ev = _events(spark, d)
    ev = ev[ev.event_time.notna()].copy()
    ev["hour_start"] = pd.to_datetime(ev.event_time).dt.floor("h")
    out = []
    for (hour, cur), g in ev.groupby(["hour_start", ev.currency.fillna(NULL_KEY)], dropna=False):
        amounts = [a for a in g.amount if a is not None and not (isinstance(a, float) and math.isnan(a))]
        out.append({
            "hour_start": hour, "currency": None if cur == NULL_KEY else cur, "payments": len(g),
            "users": g.user_id.dropna().nunique(), "total_amount": sum(amounts) if amounts else None,
            "high_value": sum(1 for a in g.amount if a is not None and (math.isnan(a) or a > 1000)),
        })
    assert_same_rows(reports.hourly_payment_volume(spark, d), _frame(out))


@pytest.mark.parametrize("folder", FOLDERS)
def test_timestamp_census_and_quality(spark, data_root, folder):
    d = _dir(data_root, folder)
    ev = _events(spark, d)
    shape = ev.timestamp.map(lambda s: None if s is None else "".join("d" if c in "0123456789" else c for c in s))
    census = []
    for s, g in ev.groupby(shape.fillna(NULL_KEY), dropna=False):
        census.append({"shape": None if s == NULL_KEY else s, "messages": len(g), "parsed": int(g.event_time.notna().sum())})
    assert_same_rows(reports.timestamp_format_census(spark, d), pd.DataFrame(census))
    n = len(ev)
    def nulls(f):
        return int(sum(1 for v in ev[f] if v is None))

    quality = [{"field": f, "total_rows": n, "null_rows": nulls(f), "null_share": nulls(f) / n}
               for f in ("user_id", "transaction_id", "amount", "currency", "timestamp", "location", "method", "event_time")]
    bad = int(sum(1 for v in ev.is_object if not v))
    quality.append({"field": "_payload", "total_rows": n, "null_rows": bad, "null_share": bad / n})
    assert_same_rows(reports.payload_quality_report(spark, d), pd.DataFrame(quality))


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_report(spark, data_root, folder):
    d = _dir(data_root, folder)
    ev = _events(spark, d)
    ev["hour_start"] = pd.to_datetime(ev.broker_time).dt.tz_localize(None).dt.floor("h") if pd.to_datetime(ev.broker_time).dt.tz is not None else pd.to_datetime(ev.broker_time).dt.floor("h")
    bt = pd.to_datetime(ev.broker_time)
    if bt.dt.tz is not None:
        bt = bt.dt.tz_convert("UTC").dt.tz_localize(None)
    lag = (bt - pd.to_datetime(ev.event_time)).dt.total_seconds()
    ev["lag"] = lag
    out = []
    for hour, g in ev.groupby("hour_start"):
        lg = g.lag.dropna()
        out.append({"hour_start": hour, "messages": len(g), "timed": int(g.event_time.notna().sum()),
                    "late_1m": int((lg > 60).sum()), "late_1h": int((lg > 3600).sum()), "early": int((lg < 0).sum()),
                    "max_lag_seconds": float(lg.max()) if len(lg) else None})
    assert_same_rows(reports.arrival_lag_report(spark, d), _frame(out))


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_dedup(spark, data_root, folder):
    d = _dir(data_root, folder)
    ev = _events(spark, d)
    ev = ev.drop_duplicates(["kafka_partition", "kafka_offset"])
    merge = ev.is_object & ev.transaction_id.notna()
    kept = ev[merge].sort_values(["broker_time", "kafka_partition", "kafka_offset"]).drop_duplicates("raw")
    want = pd.concat([kept, ev[~merge]])
    got = reports.message_dedup(spark, d)
    assert sorted(zip(want.kafka_partition, want.kafka_offset)) == sorted((r.kafka_partition, r.kafka_offset) for r in got.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_new_locations(spark, data_root, folder):
    d = _dir(data_root, folder)
    hist = spark.read.parquet(f"{d}/payments.parquet").toPandas()
    hist = hist[hist.user_id.notna()]
    places = hist[hist.location.notna()].groupby("user_id").location.agg(lambda s: set(s))
    users = set(hist.user_id)
    ev = _events(spark, d)
    rows = []
    for r in ev.itertuples():
        if r.user_id is None or r.location is None or r.user_id not in users:
            continue
        known = places.get(r.user_id, set())
        if r.location not in known:
            rows.append({"kafka_partition": r.kafka_partition, "kafka_offset": r.kafka_offset, "user_id": r.user_id,
                         "location": r.location, "event_time": r.event_time, "history_locations": len(known)})
    assert_same_rows(reports.user_new_locations(spark, d), pd.DataFrame(rows, columns=[
        "kafka_partition", "kafka_offset", "user_id", "location", "event_time", "history_locations"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_alerts_and_feed(spark, data_root, folder):
    d = _dir(data_root, folder)
    al = _alerts(spark, d)
    cols = ["kafka_partition", "kafka_offset", "user_id", "transaction_id", "amount", "fraud_type", "reason",
            "window_start", "count", "location_count", "country_count", "event_time", "alert_time"]
    assert_same_rows(feed.decode_alert_messages(spark, d), al[cols], cols)
    typed = al[al.fraud_type.notna()].copy()
    typed["_t"] = pd.to_datetime(typed.alert_time)
    top = typed.sort_values(
        ["_t", "fraud_type", "user_id", "transaction_id"], ascending=[False, True, True, True], na_position="last"
    ).head(100)
    got = feed.recent_alerts(spark, d).orderBy("rank").collect()
    assert len(got) == len(top)
    assert [(r.alert_time, r.fraud_type, r.user_id, r.transaction_id) for r in got] == [
        (None if pd.isna(a) else a, f, u, t) for a, f, u, t in zip(top.alert_time, top.fraud_type, top.user_id, top.transaction_id)
    ]
    s = feed.feed_summary(spark, d).first()
    assert (s.total_alerts, s.high_value_count) == (len(top), int((top.fraud_type == "high_value").sum()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_reports(spark, data_root, folder):
    d = _dir(data_root, folder)
    al = _alerts(spark, d)
    ok = al[al.fraud_type.notna() & al.alert_time.notna()].copy()
    ok["alert_date"] = pd.to_datetime(ok.alert_time).dt.date
    daily = ok.groupby(["alert_date", "fraud_type"]).agg(alerts=("fraud_type", "size"), users=("user_id", "nunique")).reset_index()
    assert_same_rows(reports.alert_counts_by_type_day(spark, d), daily)
    bt = pd.to_datetime(ok.broker_time)
    if bt.dt.tz is not None:
        bt = bt.dt.tz_convert("UTC").dt.tz_localize(None)
    ok["delay"] = (bt - pd.to_datetime(ok.alert_time)).dt.total_seconds()
    lat = ok.groupby("fraud_type").agg(alerts=("delay", "size"), avg_delay_seconds=("delay", "mean"),
                                       max_delay_seconds=("delay", "max"), over_5m=("delay", lambda s: int((s > 300).sum()))).reset_index()
    assert_same_rows(reports.alert_latency_report(spark, d), lat)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_message_dedup(spark, data_root, folder):
    d = _dir(data_root, folder)
    al = _alerts(spark, d).drop_duplicates(["kafka_partition", "kafka_offset"])
    merge = al.fraud_type.notna()
    kept = al[merge].sort_values(["broker_time", "kafka_partition", "kafka_offset"]).drop_duplicates("raw")
    want = pd.concat([kept, al[~merge]])
    got = reports.alert_message_dedup(spark, d)
    assert sorted(zip(want.kafka_partition, want.kafka_offset)) == sorted((r.kafka_partition, r.kafka_offset) for r in got.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_alerts_per_user(spark, data_root, folder):
    d = _dir(data_root, folder)
    al = _alerts(spark, d)
    ok = al[al.user_id.notna() & al.fraud_type.notna()].copy()
    ok["_t"] = pd.to_datetime(ok.alert_time)
    got = reports.recent_alerts_per_user(spark, d).collect()
    got_keys = sorted((r.user_id, r.rank, r.alert_time, r.fraud_type, r.transaction_id) for r in got)
    want = []
    for user, g in ok.groupby("user_id"):
        g = g.sort_values(["_t", "fraud_type", "transaction_id", "broker_time"], ascending=[False, True, True, False], na_position="last").head(5)
        for i, r in enumerate(g.itertuples(), start=1):
            want.append((user, i, None if pd.isna(r.alert_time) else r.alert_time, r.fraud_type, r.transaction_id))
    assert got_keys == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reports_within_bounds(spark, data_root, folder):
    d = _dir(data_root, folder)
    ev = _events(spark, d)
    ev = ev[ev.event_time.notna()].copy()
    ev["hour_start"] = pd.to_datetime(ev.event_time).dt.floor("h")
    exact = ev.groupby("hour_start").agg(users=("user_id", "nunique"), payments=("hour_start", "size"))
    for r in reports.approx_distinct_users_per_hour(spark, d).collect():
        e = exact.loc[pd.Timestamp(r.hour_start)]
        assert r.payments == e.payments
        assert abs(r.users_approx - e.users) <= 0.08 * e.users
    hist = spark.read.parquet(f"{d}/payments.parquet").toPandas()
    hist = hist[hist.currency.notna() & hist.amount.notna() & ~hist.amount.isna()]
    hist = hist[~hist.amount.map(lambda a: isinstance(a, float) and math.isnan(a))]
    for r in reports.amount_quantiles_by_currency(spark, d).collect():
        a = sorted(hist[hist.currency == r.currency].amount)
        n = len(a)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            below = sum(1 for x in a if x < v)
            at_or_below = sum(1 for x in a if x <= v)
            assert below <= (q + 0.005) * n and at_or_below >= (q - 0.005) * n


def test_valid_messages_go_on_to_the_rules(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    quarantined = reports.payload_quarantine(spark, d, f"{scratch}/quarantine", f"{scratch}/alerts")
    alerts = spark.read.parquet(f"{scratch}/alerts").where("fraud_type = 'high_value'")
    valid = screening.decode_transactions(spark, d).where("user_id is not null and amount is not null and event_time is not null")
    assert alerts.count() == valid.where("amount > 1000").count() > 0
    assert quarantined.count() + valid.count() == spark.read.parquet(f"{d}/payment_events.parquet").count()
