"""Screening jobs: decoding, the four rules and their combined alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscreen.operators import rules
from payscreen.session import use_utc, work_path
from payscreen.sources import tables


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments from the landed transaction topic, one row per message."""
    use_utc(spark)
    return tables.decoded_payment_events(spark, data_dir)


def high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments above 1000 in the history, with the published reason text."""
    use_utc(spark)
    return rules.high_value(tables.payments(spark, data_dir))


def user_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per user and tumbling minute of event time."""
    use_utc(spark)
    return rules.window_counts(tables.payments(spark, data_dir), "1 minute")


def high_frequency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than three payments in a tumbling minute."""
    use_utc(spark)
    return rules.high_frequency(tables.payments(spark, data_dir))


def user_window_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct locations per user and tumbling five minutes."""
    use_utc(spark)
    return rules.window_distinct(tables.payments(spark, data_dir), "location", "5 minutes")


def location_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users paying in more than two distinct locations in a tumbling five minutes."""
    use_utc(spark)
    return rules.location_anomaly(tables.payments(spark, data_dir))


def country_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose payments map to two or more countries in a tumbling five minutes."""
    use_utc(spark)
    return rules.country_anomaly(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


def combined_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four rules over the payment history, in the common alert columns."""
    use_utc(spark)
    return rules.screen(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))


def topic_dump_rescreen(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """All four rules re-run in batch over the landed transaction topic.

    The messages are decoded once into a typed table, which the three rule
    branches then read column-pruned, instead of parsing the JSON three times.
    The alerts are written to a Parquet archive (by default a new folder
    under the checkpoint root) and read back as the result.
    """
    use_utc(spark)
    decoded = tables.materialize(tables.decoded_payment_events(spark, data_dir), "decoded_topic")
    alerts = rules.screen(decoded, tables.city_countries(spark, data_dir))
    path = archive_path or work_path(spark, "rescreen_archive")
    alerts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
