"""Physical plans have the shape the design promises."""

from __future__ import annotations

import os
import re

from payscreen.functions.timeparse import with_event_time
from payscreen.operators import feed, lookup, reports, rules, trailing
from payscreen.functions.codec import decode_alerts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)


def _payments(spark, data_root):
    return with_event_time(spark.read.parquet(os.path.join(data_root, "sf0.01", "payments.parquet")))


def _lookup(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "city_countries.parquet"))


def test_high_value_is_a_pushed_down_filter(spark, data_root):
    plan = _plan(rules.high_value(_payments(spark, data_root)))
    assert "Exchange" not in plan
    assert "GreaterThan(amount,1000.0)" in plan


def test_frequency_rule_shuffles_once_by_user_and_window(spark, data_root):
    plan = _plan(rules.high_frequency(_payments(spark, data_root)))
    shuffles = _shuffles(plan)
    assert len(shuffles) == 1 and "user_id" in shuffles[0] and "window" in shuffles[0]
    assert "partial_count" in plan


def test_place_rules_share_one_shuffle_and_broadcast_the_lookup(spark, data_root):
    tx = lookup.attach_country(_payments(spark, data_root), _lookup(spark, data_root))
    plan = _plan(rules.place_anomalies(tx))
    assert len(_shuffles(plan)) == 1
    assert "BroadcastHashJoin" in plan


def test_no_python_in_the_rules(spark, data_root):
    plan = _plan(rules.screen(_payments(spark, data_root), _lookup(spark, data_root)))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", plan)


def test_trailing_counts_shuffle_once_by_user_and_bucket(spark, data_root):
    plan = _plan(trailing.trailing_counts(_payments(spark, data_root)))
    shuffles = _shuffles(plan)
    assert len(shuffles) == 1 and "user_id" in shuffles[0] and "bucket" in shuffles[0]


def test_per_user_top_k_limits_before_the_shuffle(spark, data_root):
    alerts = decode_alerts(spark.read.parquet(os.path.join(data_root, "sf0.01", "alert_messages.parquet")))
    plan = _plan(reports.recent_alerts_per_user(alerts))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_feed_is_a_bounded_top_n(spark, data_root):
    alerts = decode_alerts(spark.read.parquet(os.path.join(data_root, "sf0.01", "alert_messages.parquet")))
    plan = _plan(feed.recent_alerts(alerts))
    assert "TakeOrderedAndProject" in plan
