"""The recent-alert feed: latest alerts, counters and review fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions.text import review_amount
from payscreen.schemas import HIGH_VALUE

FEED_SIZE = 100

FEED_COLUMNS = (
    "fraud_type", "user_id", "transaction_id", "amount", "currency", "timestamp", "location",
    "method", "reason", "window_start", "count", "location_count", "country_count", "alert_time",
)


def feed_order() -> list[Column]:
    """Newest alert first; ties by type, user and transaction, nulls last."""
    return [
        F.col("alert_time").desc_nulls_last(),
        F.col("fraud_type").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("transaction_id").asc_nulls_last(),
    ]


def recent_alerts(alerts: DataFrame, n: int = FEED_SIZE, order_by: list[Column] | None = None,
                  columns: tuple[str, ...] = FEED_COLUMNS) -> DataFrame:
    """The first ``n`` alerts in feed order, numbered by ``rank`` from 1.

    Alerts without a type are left out. ``orderBy().limit()`` plans as a
    per-task top-n followed by one merge of at most ``n`` rows per task, so
    the whole alert table is never sorted or moved to one place; only the
    final ``n`` rows are numbered.
    """
    order = order_by or feed_order()
    top = alerts.where(F.col("fraud_type").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *columns)


def feed_summary(feed: DataFrame) -> DataFrame:
    """The dashboard counters of a feed: its size and its high-value alerts.

    Always exactly one row; an empty feed gives zeros.
    """
    return feed.agg(
        F.count(F.lit(1)).cast("long").alias("total_alerts"),
        F.count(F.when(F.col("fraud_type") == F.lit(HIGH_VALUE), F.lit(1))).cast("long").alias("high_value_count"),
    )


def stamp_received(alerts: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``received_at``: the clock in UTC as ``yyyy-MM-dd HH:mm:ss``.

    The clock defaults to the query's processing time, one value per query.
    """
    clock = F.current_timestamp() if clock is None else clock
    utc = F.to_utc_timestamp(clock, F.current_timezone())
    return alerts.withColumn("received_at", F.date_format(utc, "yyyy-MM-dd HH:mm:ss"))


def alert_details(feed: DataFrame) -> DataFrame:
    """The seven review fields a feed card shows, amount as ``$1500 EUR``."""
    return feed.select(
        "rank", "fraud_type", "transaction_id", "user_id",
        review_amount(F.col("amount"), F.col("currency")).alias("review_amount"),
        "location", "reason", "received_at",
    )
