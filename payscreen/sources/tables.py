"""The stored tables of a screening deployment, read from one folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``payment_events`` and ``alert_messages`` (landed topic messages),
``payments`` (typed transaction history) and ``city_countries`` (the
location-to-country lookup).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscreen.functions.codec import decode_alerts, decode_transactions
from payscreen.functions.timeparse import with_event_time
from payscreen.session import work_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the work folder and read it back.

    Used where several branches consume one expensive derivation (decoded
    JSON): each branch then reads only its columns from the table instead of
    decoding the messages again, and the lineage is cut.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment history with ``event_time`` parsed from its text."""
    return with_event_time(raw_payments(spark, data_dir))


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transaction messages, raw."""
    return read_table(spark, data_dir, "payment_events")


def decoded_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transaction messages decoded into typed payments."""
    return decode_transactions(payment_events(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_messages")


def decoded_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_alerts(alert_messages(spark, data_dir))


def city_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_countries")
