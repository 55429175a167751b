"""Jobs over the alert topic: decoding, the dashboard feed and its counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.functions.codec import encode_alerts
from payscreen.operators import feed, rules
from payscreen.session import use_utc, work_path
from payscreen.sources.topic import Topic, read_batch, write_batch
from payscreen.sources import tables

# A fixed clock (UTC) for reproducible receipt stamps in reports.
REPORT_CLOCK = dt.datetime(2026, 3, 9, 12, 0, 0, tzinfo=dt.timezone.utc)


def decode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert topic messages decoded into the combined alert columns."""
    use_utc(spark)
    return tables.decoded_alert_messages(spark, data_dir)


def encode_alert_messages(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Combined alerts over the history, published as alert topic messages.

    Without a topic, a new folder of JSON lines under the checkpoint root
    serves as the topic. The published messages are read back as (key, value).
    """
    use_utc(spark)
    alerts = rules.screen(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))
    target = topic or Topic("jsonl", work_path(spark, "alert_topic"))
    write_batch(encode_alerts(alerts), target)
    return read_batch(spark, target).select(F.col("msg_key").alias("key"), "value")


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 100 alerts of the alert topic, newest first."""
    use_utc(spark)
    return feed.recent_alerts(tables.decoded_alert_messages(spark, data_dir))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two dashboard counters over the latest 100 alerts."""
    use_utc(spark)
    return feed.feed_summary(feed.recent_alerts(tables.decoded_alert_messages(spark, data_dir)))


def _fixed_clock():
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((REPORT_CLOCK - epoch) // dt.timedelta(microseconds=1)))


def stamp_received_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded alert stamped with one receipt time."""
    use_utc(spark)
    stamped = feed.stamp_received(tables.decoded_alert_messages(spark, data_dir))
    return stamped.select("kafka_partition", "kafka_offset", "fraud_type", "user_id", "transaction_id", "alert_time", "received_at")


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fields of the feed cards, stamped with a fixed clock."""
    use_utc(spark)
    recent = feed.recent_alerts(tables.decoded_alert_messages(spark, data_dir))
    return feed.alert_details(feed.stamp_received(recent, _fixed_clock()))
