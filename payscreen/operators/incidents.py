"""Alerts merged into incidents, one case per user and episode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.operators.trailing import MINUTE_MICROS, with_episode
from payscreen.schemas import ALERT_TYPES

#: The longest window of the rules.
LONGEST_WINDOW_MICROS = 5 * MINUTE_MICROS


def has_incident() -> Column:
    """Whether an alert can be placed in an incident: it names a user and a time."""
    return F.col("user_id").isNotNull() & F.col("alert_time").isNotNull()


def alert_incidents(alerts: DataFrame, gap_micros: int = LONGEST_WINDOW_MICROS) -> DataFrame:
    """Incidents: alerts of a user that follow one another by at most ``gap``.

    One row per incident, also for a single alert, with its first and last
    alert time and the number of alerts of each type. Repeats count.
    """
    t = F.unix_micros("alert_time")
    counts = [F.count(F.when(F.col("fraud_type") == kind, F.lit(1))).alias(kind) for kind in ALERT_TYPES]
    parts = alerts.where(has_incident()).groupBy("user_id", (t - F.pmod(t, F.lit(gap_micros))).alias("_bucket")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("alerts"), *counts
    )
    incidents = with_episode(parts, gap_micros).groupBy("user_id", "_episode").agg(
        F.max("_last").alias("_end"), *[F.sum(name).alias(name) for name in ("alerts", *ALERT_TYPES)]
    )
    return incidents.select(
        "user_id",
        F.timestamp_micros("_episode").alias("incident_start"),
        F.timestamp_micros("_end").alias("incident_end"),
        "alerts",
        *ALERT_TYPES,
    )
