"""The four screening rules and the windowed aggregates they stand on.

Every function takes and returns a DataFrame and works on batch and on
streaming input alike. On a stream, set the watermark once on ``event_time``
before branching into the rules; the rules never set their own.

Input columns: the seven payment fields and ``event_time`` (see
:func:`payscreen.functions.timeparse.with_event_time`). Thresholds are strict:
an alert needs a metric strictly above ``above``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.functions.text import country_reason, frequency_reason, high_value_reason, location_reason
from payscreen.operators.lookup import attach_country
from payscreen.schemas import (
    COMBINED_ALERT_COLUMNS,
    COMBINED_ALERT_SCHEMA,
    COUNTRY_ANOMALY,
    HIGH_FREQUENCY,
    HIGH_VALUE,
    HIGH_VALUE_COLUMNS,
    LOCATION_ANOMALY,
    TRANSACTION_FIELDS,
)

DEFAULT_HIGH_VALUE = 1000.0
DEFAULT_FREQUENCY_WINDOW = "1 minute"
DEFAULT_FREQUENCY_ABOVE = 3
DEFAULT_PLACE_WINDOW = "5 minutes"
DEFAULT_LOCATION_ABOVE = 2
DEFAULT_COUNTRY_ABOVE = 1


def tag_alerts(df: DataFrame, fraud_type: str, reason: Column) -> DataFrame:
    """Add the alert type and reason columns."""
    return df.withColumns({"fraud_type": F.lit(fraud_type), "reason": reason})


def high_value(tx: DataFrame, above: float = DEFAULT_HIGH_VALUE, with_alert_time: bool = False) -> DataFrame:
    """One alert per payment with ``amount > above``.

    Currency is ignored. A null amount never alerts; NaN sorts above every
    number and alerts. Payments with no event time still alert.
    """
    out = tx.filter(F.col("amount") > F.lit(float(above))).select(*TRANSACTION_FIELDS, "event_time")
    out = tag_alerts(out, HIGH_VALUE, high_value_reason(F.col("amount")))
    cols = list(HIGH_VALUE_COLUMNS)
    if with_alert_time:
        out = out.withColumn("alert_time", F.col("event_time"))
        cols.append("alert_time")
    return out.select(*cols)


def _windowed(tx: DataFrame, duration: str):
    return tx.where(F.col("event_time").isNotNull()).groupBy(
        F.col("user_id"), F.window(F.col("event_time"), duration).alias("window")
    )


def window_counts(tx: DataFrame, duration: str = DEFAULT_FREQUENCY_WINDOW) -> DataFrame:
    """Payments per user and tumbling event-time window.

    Windows are half-open and aligned to the Unix epoch. Null users form one
    group; rows without an event time are in no window; repeats count.
    Columns: user_id, window_start, window_end, count.
    """
    return _windowed(tx, duration).agg(F.count(F.lit(1)).alias("count")).select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "count",
    )


def window_distinct(tx: DataFrame, column: str = "location", duration: str = DEFAULT_PLACE_WINDOW, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per user and window.

    ``size(collect_set)`` is exact, needs one shuffle with a partial
    aggregate per task, and is accepted on streams (a distinct aggregate is
    not). Strings compare byte for byte.
    """
    name = name or f"{column}_count"
    return _windowed(tx, duration).agg(F.size(F.collect_set(column)).cast("long").alias(name)).select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        name,
    )


def high_frequency(
    tx: DataFrame,
    duration: str = DEFAULT_FREQUENCY_WINDOW,
    above: int = DEFAULT_FREQUENCY_ABOVE,
    with_alert_time: bool = False,
) -> DataFrame:
    """One alert per user and window holding more than ``above`` payments."""
    counts = window_counts(tx, duration).filter(F.col("count") > F.lit(above))
    return _window_alert(counts, "count", HIGH_FREQUENCY, frequency_reason(F.col("count"), duration), with_alert_time)


def _window_alert(groups: DataFrame, metric: str, fraud_type: str, reason: Column, with_alert_time: bool) -> DataFrame:
    out = tag_alerts(groups, fraud_type, reason)
    cols = ["user_id", "window_start", metric, "fraud_type", "reason"]
    if with_alert_time:
        out = out.withColumn("alert_time", F.col("window_end"))
        cols.append("alert_time")
    return out.select(*cols)


def location_anomaly(
    tx: DataFrame,
    duration: str = DEFAULT_PLACE_WINDOW,
    above: int = DEFAULT_LOCATION_ABOVE,
    with_alert_time: bool = False,
) -> DataFrame:
    """One alert per user and window with more than ``above`` distinct locations."""
    groups = window_distinct(tx, "location", duration).filter(F.col("location_count") > F.lit(above))
    return _window_alert(groups, "location_count", LOCATION_ANOMALY, location_reason(F.col("location_count"), duration), with_alert_time)


def country_anomaly(
    tx: DataFrame,
    lookup: DataFrame,
    duration: str = DEFAULT_PLACE_WINDOW,
    above: int = DEFAULT_COUNTRY_ABOVE,
    with_alert_time: bool = False,
) -> DataFrame:
    """One alert per user and window whose payments map to more than ``above`` countries.

    Each location maps to a country by exact match in ``lookup`` (columns
    location, country; unique on location). Unmapped and null locations give
    no country and do not count.
    """
    groups = window_distinct(attach_country(tx, lookup), "country", duration).filter(F.col("country_count") > F.lit(above))
    return _window_alert(groups, "country_count", COUNTRY_ANOMALY, country_reason(F.col("country_count"), duration), with_alert_time)


def place_anomalies(
    tx_with_country: DataFrame,
    duration: str = DEFAULT_PLACE_WINDOW,
    location_above: int = DEFAULT_LOCATION_ABOVE,
    country_above: int = DEFAULT_COUNTRY_ABOVE,
) -> DataFrame:
    """Location and country anomaly alerts from one shared aggregate.

    Both rules group by user and the same window, so one aggregation (one
    shuffle, one state store on a stream) computes both distinct counts; each
    group then yields up to two alerts. Output columns: user_id,
    window_start, location_count, country_count (one of them null per row),
    fraud_type, reason, alert_time.
    """
    groups = _windowed(tx_with_country, duration).agg(
        F.size(F.collect_set("location")).cast("long").alias("location_count"),
        F.size(F.collect_set("country")).cast("long").alias("country_count"),
    )
    candidates = F.array(
        F.when(
            F.col("location_count") > F.lit(location_above),
            F.struct(F.lit(LOCATION_ANOMALY).alias("fraud_type"), F.col("location_count").alias("metric")),
        ),
        F.when(
            F.col("country_count") > F.lit(country_above),
            F.struct(F.lit(COUNTRY_ANOMALY).alias("fraud_type"), F.col("country_count").alias("metric")),
        ),
    )
    hits = groups.select(
        "user_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("alert_time"),
        F.explode(candidates).alias("hit"),
    ).where(F.col("hit").isNotNull())
    is_location = F.col("hit.fraud_type") == F.lit(LOCATION_ANOMALY)
    return hits.select(
        "user_id",
        "window_start",
        F.when(is_location, F.col("hit.metric")).alias("location_count"),
        F.when(~is_location, F.col("hit.metric")).alias("country_count"),
        F.col("hit.fraud_type").alias("fraud_type"),
        F.when(is_location, location_reason(F.col("hit.metric"), duration))
        .otherwise(country_reason(F.col("hit.metric"), duration))
        .alias("reason"),
        "alert_time",
    )


def combine_alerts(*alerts: DataFrame) -> DataFrame:
    """Merge alerts of any rules into the common column set, nulls where a
    column does not apply. Nothing is deduplicated."""
    merged = None
    for df in alerts:
        merged = df if merged is None else merged.unionByName(df, allowMissingColumns=True)
    return merged.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in merged.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in COMBINED_ALERT_SCHEMA.fields]
    )


def screen(
    tx: DataFrame,
    lookup: DataFrame,
    high_value_above: float = DEFAULT_HIGH_VALUE,
    frequency_window: str = DEFAULT_FREQUENCY_WINDOW,
    frequency_above: int = DEFAULT_FREQUENCY_ABOVE,
    place_window: str = DEFAULT_PLACE_WINDOW,
    location_above: int = DEFAULT_LOCATION_ABOVE,
    country_above: int = DEFAULT_COUNTRY_ABOVE,
) -> DataFrame:
    """All four rules over one payment table or stream, as combined alerts.

    High value is a filter with no shuffle; the frequency rule is one
    aggregation; location and country anomalies share a second one.
    """
    hv = high_value(tx, high_value_above, with_alert_time=True)
    hf = high_frequency(tx, frequency_window, frequency_above, with_alert_time=True)
    places = place_anomalies(attach_country(tx, lookup), place_window, location_above, country_above)
    return combine_alerts(hv, hf, places)


__all__ = [
    "COMBINED_ALERT_COLUMNS",
    "combine_alerts",
    "country_anomaly",
    "high_frequency",
    "high_value",
    "location_anomaly",
    "place_anomalies",
    "screen",
    "tag_alerts",
    "window_counts",
    "window_distinct",
]
