"""Windowed alerts that live screening missed because messages came too late.

A live window closes once the watermark passes its end; what arrives later no
longer counts there. Over the landed topic every row counts, so comparing both
counts shows the alerts that should have been raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.functions.text import country_reason, frequency_reason, location_reason
from payscreen.operators import rules
from payscreen.operators.lookup import attach_country
from payscreen.schemas import COUNTRY_ANOMALY, HIGH_FREQUENCY, LOCATION_ANOMALY


def _windows(tx: DataFrame, duration: str, delay: str):
    """``tx`` by user and window, each row marked ``timely`` if it arrived before the window closed."""
    rows = tx.where(F.col("event_time").isNotNull()).withColumn("window", F.window("event_time", duration))
    timely = F.col("broker_time") < F.col("window.end") + F.expr(f"INTERVAL {delay}")
    return rows.withColumn("timely", timely).groupBy("user_id", "window")


def _missed(fraud_type: str, counted: str, above: int, reason: Column) -> Column:
    """The alert of one rule as a struct; null unless only the full count passes the threshold."""
    full, timely = F.col(counted), F.col(f"timely_{counted}")
    return F.when(
        (full > above) & (timely <= above),
        F.struct(F.lit(fraud_type).alias("fraud_type"), timely.alias("timely_count"), full.alias("full_count"), reason.alias("reason")),
    )


def _alerts(groups: DataFrame, *missed: Column) -> DataFrame:
    found = groups.select("user_id", "window", F.explode(F.array_compact(F.array(*missed))).alias("alert"))
    return found.select(
        "alert.fraud_type", "user_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("alert_time"),
        "alert.timely_count", "alert.full_count", "alert.reason",
    )


def missed_alerts(tx: DataFrame, lookup: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Alerts of the three windowed rules that need rows which arrived over ``delay`` after their window's end.

    ``tx`` holds decoded payments with ``broker_time``. Columns: fraud_type,
    user_id, window_start, alert_time (the window's end), timely_count,
    full_count, reason. Null users form one group, as in the rules.
    """
    minute, five = rules.DEFAULT_FREQUENCY_WINDOW, rules.DEFAULT_PLACE_WINDOW

    def distinct(column: str | Column) -> Column:
        return F.size(F.collect_set(column)).cast("long")

    payments = _windows(tx, minute, delay).agg(
        F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("timely"), F.lit(1))).alias("timely_payments")
    )
    places = _windows(attach_country(tx, lookup), five, delay).agg(
        distinct("location").alias("locations"),
        distinct(F.when(F.col("timely"), F.col("location"))).alias("timely_locations"),
        distinct("country").alias("countries"),
        distinct(F.when(F.col("timely"), F.col("country"))).alias("timely_countries"),
    )
    return _alerts(
        payments,
        _missed(HIGH_FREQUENCY, "payments", rules.DEFAULT_FREQUENCY_ABOVE, frequency_reason(F.col("payments"), minute)),
    ).unionByName(_alerts(
        places,
        _missed(LOCATION_ANOMALY, "locations", rules.DEFAULT_LOCATION_ABOVE, location_reason(F.col("locations"), five)),
        _missed(COUNTRY_ANOMALY, "countries", rules.DEFAULT_COUNTRY_ABOVE, country_reason(F.col("countries"), five)),
    ))


def as_combined_alerts(missed: DataFrame) -> DataFrame:
    """Missed alerts in the common alert columns, with the full count as their metric."""
    def metric(fraud_type: str) -> Column:
        return F.when(F.col("fraud_type") == fraud_type, F.col("full_count"))

    return rules.combine_alerts(missed.withColumns({
        "count": metric(HIGH_FREQUENCY),
        "location_count": metric(LOCATION_ANOMALY),
        "country_count": metric(COUNTRY_ANOMALY),
    }))
