"""Analyst reports over the payment history, the landed topics and the alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.functions.codec import decode_alerts, decode_transactions_checked
from payscreen.operators import currency, incidents, landing, places, reports, rules, summaries, trailing
from payscreen.operators.components import shared_key_groups
from payscreen.operators.dedup import dedup_messages
from payscreen.operators.lookup import attach_country
from payscreen.operators.risk import shared_key_risk
from payscreen.session import use_utc, work_path
from payscreen.sources import tables

_ENVELOPE_KEEP = ("kafka_partition", "kafka_offset", "broker_time", "topic", "msg_key", "value")


def _history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.screen(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


# Trailing windows and sessions


def trailing_minute_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that end a burst of four or more by one user within a trailing minute."""
    use_utc(spark)
    counts = trailing.trailing_counts(tables.payments(spark, data_dir), trailing.MINUTE_MICROS)
    return counts.where(F.col("burst_count") > 3).select("user_id", "transaction_id", "event_time", "burst_count")


def trailing_five_minute_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments in a different country from another of the user's payments in the previous five minutes."""
    use_utc(spark)
    tx = attach_country(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))
    counts = trailing.trailing_distinct(
        tx, "country", 5 * trailing.MINUTE_MICROS, payload=["transaction_id", "event_time", "location", "country"]
    )
    return counts.where(F.col("coverage") >= 2).select(
        "user_id", "transaction_id", "event_time", "location", "country", F.col("coverage").alias("country_count")
    )


def payment_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions split by gaps over 60 seconds, two or more payments each."""
    use_utc(spark)
    return trailing.burst_sessions(tables.payments(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str, unplaced_path: str | None = None) -> DataFrame:
    """The alerts of all rules over the history, merged into one incident per user and episode.

    Alerts without a user or a time belong to none. They are written to a table
    of their own at ``unplaced_path``, by default a new one under the checkpoint root.
    """
    use_utc(spark)
    alerts = tables.materialize(_history_alerts(spark, data_dir), "history_alerts")
    alerts.where(~incidents.has_incident()).write.parquet(unplaced_path or work_path(spark, "alerts_without_incident"))
    return incidents.alert_incidents(alerts)


# Alert topic reports


def alert_counts_by_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert totals per alert type from the alert topic."""
    use_utc(spark)
    return reports.alert_counts_by_type_day(tables.decoded_alert_messages(spark, data_dir))


def recent_alerts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest alerts of every user from the alert topic."""
    use_utc(spark)
    return reports.recent_alerts_per_user(tables.decoded_alert_messages(spark, data_dir))


def alert_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay of each alert type to the alert topic."""
    use_utc(spark)
    return reports.alert_latency_report(tables.decoded_alert_messages(spark, data_dir))


def alert_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert topic with replayed copies and re-sent alerts removed."""
    use_utc(spark)
    raw = tables.alert_messages(spark, data_dir)
    decoded = decode_alerts(raw, keep=_ENVELOPE_KEEP)
    return dedup_messages(decoded, F.col("fraud_type").isNotNull())


def alert_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts the landed transactions imply against those on the alert topic."""
    use_utc(spark)
    decoded = tables.materialize(tables.decoded_payment_events(spark, data_dir), "decoded_topic")
    expected = rules.screen(decoded, tables.city_countries(spark, data_dir))
    delivered = tables.decoded_alert_messages(spark, data_dir).where(F.col("fraud_type").isNotNull())
    return reports.reconcile_alerts(expected, delivered)


# Alerts over the history


def user_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, alerts of each rule over the history, first and last alert time."""
    use_utc(spark)
    return reports.user_alert_summary(_history_alerts(spark, data_dir))


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with most alerts over the history."""
    use_utc(spark)
    return reports.top_alerted_users(reports.user_alert_summary(_history_alerts(spark, data_dir)))


def rule_overlap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users setting off two or more rules on one day."""
    use_utc(spark)
    return reports.rule_overlap_users(_history_alerts(spark, data_dir))


def user_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and week: payments, alerts per rule and the alert rate."""
    use_utc(spark)
    tx = tables.payments(spark, data_dir)
    return reports.user_alert_trend(tx, rules.screen(tx, tables.city_countries(spark, data_dir)))


def daily_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per day of history: payments, users, alerts per rule, high-value rate."""
    use_utc(spark)
    tx = tables.payments(spark, data_dir)
    return reports.daily_screening_report(tx, rules.screen(tx, tables.city_countries(spark, data_dir)))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts of each rule at neighbouring thresholds."""
    use_utc(spark)
    return reports.threshold_sensitivity(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


def window_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many user-minute windows hold each number of payments."""
    use_utc(spark)
    return reports.window_count_histogram(rules.window_counts(tables.payments(spark, data_dir), "1 minute"))


def alert_totals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert totals by day, type, country and currency with every subtotal."""
    use_utc(spark)
    alerts = tables.materialize(_history_alerts(spark, data_dir), "history_alerts")
    return summaries.alert_totals(alerts, tables.city_countries(spark, data_dir))


def location_repair_country_alerts(spark: SparkSession, data_dir: str, repairs_path: str | None = None) -> DataFrame:
    """Country alerts that misspelled locations hide.

    The repaired locations are written to ``repairs_path``, by default a new
    folder under the checkpoint root.
    """
    use_utc(spark)
    tx, lookup = tables.payments(spark, data_dir), tables.city_countries(spark, data_dir)
    unknown = tx.select("location").distinct().join(lookup.select("location"), "location", "left_anti")
    path = repairs_path or work_path(spark, "repaired_locations")
    places.closest_places(unknown, lookup).write.parquet(path)
    return places.hidden_country_alerts(tx, lookup, spark.read.parquet(path))


def distinct_users_by_period(spark: SparkSession, data_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Distinct paying users of every day, week and month, from saved daily sketches."""
    use_utc(spark)
    path = sketches_path or work_path(spark, "daily_users")
    summaries.save_user_sketches(tables.payments(spark, data_dir), path)
    return summaries.users_by_period(spark, path)


# Traffic over the live topic


def hourly_volume_anomalies(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2026, 2, 2)) -> DataFrame:
    """Hours of the history and the live topic with unexpectedly many or few payments, per currency."""
    use_utc(spark)
    columns = ["currency", "event_time"]
    every = tables.payments(spark, data_dir).select(columns).unionByName(tables.decoded_payment_events(spark, data_dir).select(columns))
    return summaries.hourly_anomalies(every, first)


def hourly_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per hour and currency on the landed transaction topic."""
    use_utc(spark)
    return reports.hourly_payment_volume(tables.decoded_payment_events(spark, data_dir))


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying users per hour on the landed transaction topic."""
    use_utc(spark)
    return reports.approx_distinct_users_per_hour(tables.decoded_payment_events(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late transaction messages reach the broker, per hour of arrival."""
    use_utc(spark)
    return reports.arrival_lag_report(tables.decoded_payment_events(spark, data_dir))


def timestamp_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of the event-time text and how many of each parse."""
    use_utc(spark)
    return reports.timestamp_format_census(tables.decoded_payment_events(spark, data_dir))


# History profiles


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity line per user and day of the history."""
    use_utc(spark)
    return reports.user_daily_activity(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user from the history."""
    use_utc(spark)
    return reports.user_profiles(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


def amount_quantiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per currency over the history."""
    use_utc(spark)
    return reports.amount_quantiles_by_currency(tables.raw_payments(spark, data_dir))


def high_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payments above 1000 per currency and method."""
    use_utc(spark)
    return reports.high_value_share(tables.raw_payments(spark, data_dir))


def country_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payments, users and spend per country."""
    use_utc(spark)
    return reports.country_payment_volume(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on two or more history rows, retries told from reuse."""
    use_utc(spark)
    return reports.duplicate_transaction_ids(tables.raw_payments(spark, data_dir))


def shared_transaction_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked by shared transaction ids, directly or through others."""
    use_utc(spark)
    return shared_key_groups(tables.raw_payments(spark, data_dir), "user_id", "transaction_id")


def shared_id_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of users linked by shared transaction ids, spread from those with alerts, to find their accomplices."""
    use_utc(spark)
    return shared_key_risk(tables.raw_payments(spark, data_dir), _history_alerts(spark, data_dir))


def card_testing_cashouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value payments after a run of tiny ones by the same user, the usual course of a stolen card."""
    use_utc(spark)
    return trailing.card_testing_cashouts(tables.payments(spark, data_dir))


def currency_normalised_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-value rule on amounts in US dollars, so that one threshold fits all currencies."""
    use_utc(spark)
    return currency.high_value_in_usd(tables.payments(spark, data_dir), tables.read_table(spark, data_dir, "fx_rates"))


# Data quality


def topic_landing_audit(spark: SparkSession, data_dir: str, gaps_path: str | None = None) -> DataFrame:
    """Whether the landed dumps of both topics are complete.

    The missing offsets, to be fetched anew, are written to ``gaps_path``, by
    default a new folder under the checkpoint root.
    """
    use_utc(spark)
    columns = ["topic", "kafka_partition", "kafka_offset"]
    landed = tables.payment_events(spark, data_dir).select(columns).unionByName(tables.alert_messages(spark, data_dir).select(columns))
    offsets = tables.materialize(landing.landed_offsets(landed), "landed_offsets")
    path = gaps_path or work_path(spark, "offset_gaps")
    landing.offset_gaps(offsets).write.mode("errorifexists").parquet(path)
    return landing.landing_audit(offsets, spark.read.parquet(path))


def payload_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                       alerts_path: str | None = None) -> DataFrame:
    """Transaction messages that cannot be screened fully, with the first failing check.

    The messages are decoded once. Those failing a check are written to a
    table of their own, which is the result; those passing go through the
    four rules, whose alerts are written to ``alerts_path``. Both paths are
    new folders under the checkpoint root by default.
    """
    use_utc(spark)
    checked = decode_transactions_checked(tables.payment_events(spark, data_dir), keep=("kafka_partition", "kafka_offset", "broker_time", "value"))
    screenable, quarantined = reports.split_screenable(tables.materialize(checked, "checked_messages"))
    path = quarantine_path or work_path(spark, "quarantine")
    quarantined.write.mode("errorifexists").parquet(path)
    alerts = rules.screen(screenable, tables.city_countries(spark, data_dir))
    alerts.write.mode("errorifexists").parquet(alerts_path or work_path(spark, "screened_alerts"))
    return spark.read.parquet(path)


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per decoded field plus malformed payloads."""
    use_utc(spark)
    checked = decode_transactions_checked(tables.payment_events(spark, data_dir), keep=())
    return reports.payload_quality_report(checked)


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction topic with replayed copies and client retries removed."""
    use_utc(spark)
    checked = decode_transactions_checked(tables.payment_events(spark, data_dir), keep=_ENVELOPE_KEEP)
    return dedup_messages(checked, F.col("is_object") & F.col("transaction_id").isNotNull())


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment locations missing from the country lookup, with their cleaned match."""
    use_utc(spark)
    return places.unmapped_locations(tables.raw_payments(spark, data_dir), tables.city_countries(spark, data_dir))


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations written several ways."""
    use_utc(spark)
    return places.location_spelling_variants(tables.raw_payments(spark, data_dir))


def user_new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payments where the user never paid before in the history."""
    use_utc(spark)
    visited = tables.materialize(places.visited_places(tables.raw_payments(spark, data_dir)), "visited_places")
    users = tables.materialize(visited.groupBy("user_id").agg(F.count("location").alias("history_locations")), "visitors")
    return places.new_locations(visited, users, tables.decoded_payment_events(spark, data_dir))
