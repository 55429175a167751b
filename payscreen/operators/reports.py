"""Analyst reports: aggregations over payments, landed messages and alerts.

Each function takes DataFrames and returns one; none collects data to the
driver. Distinct counts over unbounded groups (an hour, a day, a country)
use ``count_distinct``, which Spark plans as a two-level aggregation, while
distinct counts inside one user's day use ``collect_set``, whose state is
bounded by that user's places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions.text import digit_shape
from payscreen.functions.timeparse import micros_between, utc_date, utc_hour_start
from payscreen.operators import rules
from payscreen.operators.lookup import attach_country
from payscreen.schemas import ALERT_TYPES, COUNTRY_ANOMALY, HIGH_FREQUENCY, HIGH_VALUE, LOCATION_ANOMALY, TRANSACTION_FIELDS


def _clean_amount(amount: Column) -> Column:
    """The amount when it is a number (neither null nor NaN), else null."""
    return F.when(~F.isnan(amount), amount)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


# --------------------------------------------------------------------------
# Traffic


def hourly_payment_volume(decoded: DataFrame) -> DataFrame:
    """Payments, users, spend and high-value payments per UTC hour and currency."""
    timed = decoded.where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("users"),
        F.sum(_clean_amount(F.col("amount"))).alias("total_amount"),
        _count_if(F.col("amount") > F.lit(1000.0)).alias("high_value"),
    )


def approx_distinct_users_per_hour(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying users per UTC hour.

    The sketch has a fixed size per group, so the cost does not grow with the
    number of users; ``rsd`` is the relative standard deviation.
    """
    timed = decoded.where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"),
        F.count(F.lit(1)).alias("payments"),
    )


def arrival_lag_report(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: how late messages reach the broker."""
    lag = micros_between(F.col("broker_time"), F.col("event_time"))
    return decoded.groupBy(utc_hour_start(F.col("broker_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("timed"),
        _count_if(lag > F.lit(60_000_000)).alias("late_1m"),
        _count_if(lag > F.lit(3_600_000_000)).alias("late_1h"),
        _count_if(lag < F.lit(0)).alias("early"),
        (F.max(lag) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )


def timestamp_format_census(decoded: DataFrame) -> DataFrame:
    """Shapes of the event-time text (digits as ``d``) and how many of each parse."""
    return decoded.groupBy(digit_shape(F.col("timestamp")).alias("shape")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("parsed"),
    )


def high_value_share(tx: DataFrame, above: float = 1000.0) -> DataFrame:
    """Share of payments above the threshold per currency and method."""
    return tx.groupBy("currency", "method").agg(
        F.count(F.lit(1)).alias("payments"),
        _count_if(F.col("amount") > F.lit(float(above))).alias("high_value"),
    ).withColumn("share", F.col("high_value") / F.col("payments"))


def amount_quantiles_by_currency(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per currency (p50, p90, p99, p999).

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches of all tasks; its rank error is at most ``1 / accuracy``.
    """
    rows = tx.where(F.col("currency").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99, 0.999], accuracy)
    out = rows.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "currency", "rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), F.col("q")[3].alias("p999"),
    )


def user_daily_activity(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """One line per user and UTC day: payments, spend, places and countries."""
    rows = attach_country(tx.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()), lookup)
    amount = _clean_amount(F.col("amount"))
    return rows.groupBy("user_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount).alias("amount_sum"),
        F.max(amount).alias("max_amount"),
        F.size(F.collect_set("location")).cast("long").alias("locations"),
        F.size(F.collect_set("country")).cast("long").alias("countries"),
    )


def country_payment_volume(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Payments, users and spend per UTC day and country; unmapped as null."""
    rows = attach_country(tx.where(F.col("event_time").isNotNull()), lookup)
    return rows.groupBy(utc_date(F.col("event_time")).alias("day"), "country").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("users"),
        F.sum(_clean_amount(F.col("amount"))).alias("amount_sum"),
    )


def user_profiles(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """One profile per user: span, volume, usual place and country, currencies.

    Two aggregation levels: first per (user, location), then per user, so
    the most used location comes out of a partial aggregate and no user's
    rows are ever gathered in one place.
    """
    rows = tx.where(F.col("user_id").isNotNull())
    per_place = rows.groupBy("user_id", "location").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.collect_set("currency").alias("currencies"),
    )
    # Most rows first, then the smallest location string.
    best = F.min(F.when(F.col("location").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("location"))))
    profiles = per_place.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("payments"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("location").cast("long").alias("locations"),
        best.alias("best"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("currencies")))).alias("currencies"),
    ).withColumn("home_location", F.col("best.location"))
    small = lookup.select(F.col("location").alias("_home"), F.col("country").alias("home_country"))
    joined = profiles.join(small, profiles["home_location"] == small["_home"], "left")
    return joined.select("user_id", "payments", "first_seen", "last_seen", "locations", "home_location", "home_country", "currencies")


def duplicate_transaction_ids(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: rows, distinct versions, distinct users.

    Versions are the distinct combinations of the other six columns, nulls
    and NaN each equal to themselves (grouping normalises NaN).
    """
    others = [c for c in TRANSACTION_FIELDS if c != "transaction_id"]
    versions = tx.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id", *others).agg(F.count(F.lit(1)).alias("n"))
    out = versions.groupBy("transaction_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"),
        F.size(F.collect_set("user_id")).cast("long").alias("distinct_users"),
    )
    return out.where(F.col("rows") >= 2)


# --------------------------------------------------------------------------
# Message quality


QUARANTINE_REASONS = ("not_object", "no_user", "no_amount", "no_event_time")


def quarantine_reason(is_object: Column) -> Column:
    """The first failing check of a decoded message, null when it passes all."""
    return (
        F.when(~is_object, F.lit("not_object"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(F.col("event_time").isNull(), F.lit("no_event_time"))
    )


def payload_quality_report(checked: DataFrame) -> DataFrame:
    """Null counts per decoded field plus the count of non-object payloads.

    ``checked`` is the output of ``decode_transactions_checked``. One pass
    computes every count; the result is unpivoted into one row per field.
    """
    fields = list(TRANSACTION_FIELDS) + ["event_time"]
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [_count_if(F.col(f).isNull()).alias(f) for f in fields]
    aggs.append(_count_if(~F.col("is_object")).alias("_payload"))
    wide = checked.agg(*aggs)
    names = fields + ["_payload"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("null_rows")) for n in names]))
    long = wide.select("total_rows", stacked.alias("s")).select("s.field", "total_rows", "s.null_rows")
    return long.withColumn(
        "null_share",
        F.when(F.col("total_rows") > 0, F.col("null_rows") / F.col("total_rows")).otherwise(F.lit(0.0)),
    )


# --------------------------------------------------------------------------
# Alerts


def alert_counts_by_type_day(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct users per UTC day of the alerted moment and type."""
    rows = alerts.where(F.col("fraud_type").isNotNull() & F.col("alert_time").isNotNull())
    return rows.groupBy(utc_date(F.col("alert_time")).alias("alert_date"), "fraud_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
    )


def alert_latency_report(alerts: DataFrame) -> DataFrame:
    """Delivery delay (broker time minus alerted moment) per alert type."""
    rows = alerts.where(F.col("fraud_type").isNotNull() & F.col("alert_time").isNotNull())
    delay = micros_between(F.col("broker_time"), F.col("alert_time")) / F.lit(1_000_000.0)
    return rows.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        _count_if(delay > F.lit(300.0)).alias("over_5m"),
    )


def user_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per user: alerts of each rule, their total, first and last alert time."""
    counts = [_count_if(F.col("fraud_type") == F.lit(t)).alias(t) for t in ALERT_TYPES]
    out = alerts.groupBy("user_id").agg(
        *counts,
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
    )
    total = sum((F.col(t) for t in ALERT_TYPES), F.lit(0))
    return out.select("user_id", *ALERT_TYPES, total.cast("long").alias("total"), "first_alert", "last_alert")


def top_alerted_users(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most alerts, ties by user id; a bounded top-k."""
    order = [F.col("total").desc(), F.col("user_id").asc()]
    top = summary.where(F.col("user_id").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "user_id", "total", HIGH_VALUE, HIGH_FREQUENCY)


def recent_alerts_per_user(alerts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest alerts of every user.

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` rows per
    user inside each task before the shuffle, so a very active user sends at
    most ``k`` rows per task across the network.
    """
    rows = alerts.where(F.col("user_id").isNotNull() & F.col("fraud_type").isNotNull())
    w = Window.partitionBy("user_id").orderBy(
        F.col("alert_time").desc_nulls_last(),
        F.col("fraud_type").asc_nulls_last(),
        F.col("transaction_id").asc_nulls_last(),
        F.col("broker_time").desc(),
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), "fraud_type", "transaction_id", "alert_time", "reason")


def rule_overlap_users(alerts: DataFrame) -> DataFrame:
    """Users whose alerts on one UTC day span two or more rules."""
    rows = alerts.where(F.col("user_id").isNotNull() & F.col("alert_time").isNotNull())
    out = rows.groupBy("user_id", utc_date(F.col("alert_time")).alias("day")).agg(
        F.array_sort(F.collect_set("fraud_type")).alias("types"),
        F.count(F.lit(1)).alias("alerts"),
    )
    return out.where(F.size("types") >= 2).select("user_id", "day", F.size("types").alias("rule_types"), "types", "alerts")


def window_count_histogram(counts: DataFrame) -> DataFrame:
    """How many user windows hold each number of payments, and their share."""
    hist = counts.groupBy("count").agg(F.count(F.lit(1)).alias("windows"))
    total = F.sum("windows").over(Window.partitionBy())
    return hist.withColumn("share", F.col("windows") / total)


def daily_screening_report(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """One line per UTC day: payments, users, alerts per rule, high-value rate.

    High-value alerts count on the day of their event time, windowed alerts
    on the day of their window start.
    """
    days = tx.where(F.col("event_time").isNotNull()).groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("users"),
    )
    alert_day = F.when(F.col("fraud_type") == F.lit(HIGH_VALUE), utc_date(F.col("event_time"))).otherwise(
        utc_date(F.col("window_start"))
    )
    per_day = alerts.groupBy(alert_day.alias("day")).agg(
        *[_count_if(F.col("fraud_type") == F.lit(t)).alias(t) for t in ALERT_TYPES]
    )
    out = days.join(per_day, "day", "left")
    return out.select(
        "day", "payments", "users",
        *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in ALERT_TYPES],
    ).withColumn("high_value_rate", F.col(HIGH_VALUE) / F.col("payments"))


def threshold_sensitivity(
    tx: DataFrame,
    lookup: DataFrame,
    high_value_thresholds=(500, 1000, 2000, 5000),
    frequency_thresholds=(2, 3, 4, 5, 6),
    location_thresholds=(1, 2, 3, 4),
    country_thresholds=(1, 2, 3),
) -> DataFrame:
    """Alert counts each rule gives at neighbouring thresholds.

    Each rule's metric is computed once (one scan for high value, one
    aggregate per window length) and every threshold is counted in the same
    pass, instead of re-running the rule per threshold.
    """
    defaults = {HIGH_VALUE: 1000, HIGH_FREQUENCY: 3, LOCATION_ANOMALY: 2, COUNTRY_ANOMALY: 1}

    def counts(df: DataFrame, specs) -> DataFrame:
        """One pass over ``df`` counting ``metric > t`` for every (metric, rule, t)."""
        aggs, entries = [], []
        for metric, rule, thresholds in specs:
            for t in thresholds:
                name = f"{rule}_{t}"
                aggs.append(_count_if(F.col(metric) > F.lit(t)).alias(name))
                entries.append(F.struct(
                    F.lit(rule).alias("rule"), F.lit(float(t)).alias("threshold"), F.col(name).alias("alerts"),
                    F.lit(t == defaults[rule]).alias("default_threshold"),
                ))
        return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select("r.*")

    minute = rules.window_counts(tx, rules.DEFAULT_FREQUENCY_WINDOW)
    places = attach_country(tx, lookup).where(F.col("event_time").isNotNull()).groupBy(
        "user_id", F.window("event_time", rules.DEFAULT_PLACE_WINDOW)
    ).agg(
        F.size(F.collect_set("location")).alias("location_count"),
        F.size(F.collect_set("country")).alias("country_count"),
    )
    return (
        counts(tx, [("amount", HIGH_VALUE, high_value_thresholds)])
        .unionByName(counts(minute, [("count", HIGH_FREQUENCY, frequency_thresholds)]))
        .unionByName(counts(places, [("location_count", LOCATION_ANOMALY, location_thresholds),
                                     ("country_count", COUNTRY_ANOMALY, country_thresholds)]))
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """Messages failing a screening check, with the first failing check.

    ``checked`` comes from ``decode_transactions_checked`` with the raw
    envelope columns kept; rows passing every check are dropped.
    """
    reason = quarantine_reason(F.col("is_object"))
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_time", "value", "reason"
    )


def split_screenable(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into rows the rules can use and quarantined messages."""
    screenable = checked.where(quarantine_reason(F.col("is_object")).isNull()).drop("is_object")
    return screenable, quarantine(checked)


def reconcile_alerts(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per match key, expected against delivered alert counts; only mismatches.

    High-value alerts match on (type, user, transaction, event time cut to
    milliseconds), windowed ones on (type, user, window start). Nulls match
    nulls. One full outer join of two pre-counted sides.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        hv = F.col("fraud_type") == F.lit(HIGH_VALUE)
        k = df.select(
            "fraud_type", "user_id",
            F.when(hv, F.col("transaction_id")).alias("transaction_id"),
            F.when(hv, F.timestamp_millis(F.unix_millis(F.col("event_time")))).alias("event_time"),
            F.when(~hv, F.col("window_start")).alias("window_start"),
        )
        return k.groupBy("fraud_type", "user_id", "transaction_id", "event_time", "window_start").agg(
            F.count(F.lit(1)).alias(name)
        )

    e = keyed(expected, "expected").alias("e")
    d = keyed(delivered, "delivered").alias("d")
    keys = ["fraud_type", "user_id", "transaction_id", "event_time", "window_start"]
    cond = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = c if cond is None else cond & c
    j = e.join(d, cond, "full_outer")
    out = j.select(
        *[F.coalesce(F.col(f"e.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("e.expected"), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.col("d.delivered"), F.lit(0)).cast("long").alias("delivered"),
    )
    return out.where(F.col("expected") != F.col("delivered")).withColumn(
        "status", F.when(F.col("delivered") < F.col("expected"), F.lit("missing")).otherwise(F.lit("extra"))
    )


def week_start(day: Column) -> Column:
    """The Monday of the week holding a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def user_alert_trend(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per user and UTC week: payments, alerts of each rule and alerts per 100 payments.

    Payments count in the week of their event time, alerts in the week of
    their alerted moment; null users and undated rows are left out. Both
    sides are aggregated per (user, week) before one full outer join, so a
    busy user adds one row per week, not per payment.
    """
    pays = tx.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "user_id", week_start(utc_date(F.col("event_time"))).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("payments"))
    counted = alerts.where(F.col("user_id").isNotNull() & F.col("alert_time").isNotNull()).groupBy(
        "user_id", week_start(utc_date(F.col("alert_time"))).alias("week_start")
    ).agg(*[_count_if(F.col("fraud_type") == F.lit(t)).alias(t) for t in ALERT_TYPES])
    out = pays.join(counted, ["user_id", "week_start"], "full_outer")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("payments", *ALERT_TYPES)]
    out = out.select("user_id", "week_start", *filled)
    total = sum((F.col(t) for t in ALERT_TYPES), F.lit(0)).cast("long")
    return out.withColumn("alerts", total).withColumn(
        "alerts_per_100_payments", F.when(F.col("payments") > 0, F.col("alerts") * F.lit(100.0) / F.col("payments"))
    )
