"""Removal of duplicate deliveries from landed topic messages.

Two kinds of repeats: replayed copies (the same partition and offset landed
twice) and re-sent messages (byte-identical payloads at new offsets). Both
are removed with one aggregation keyed by the payload, so each message
crosses the network once; the earliest delivery wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.schemas import ENVELOPE_COLUMNS


def dedup_messages(raw: DataFrame, mergeable: Column) -> DataFrame:
    """Keep one row per (partition, offset), and among ``mergeable`` rows one
    per byte-identical ``value``: the one with the smallest (broker_time,
    partition, offset). Other rows are never merged by payload.

    Copies of one (partition, offset) carry the same payload, so grouping
    mergeable rows by payload removes both kinds of repeats at once.
    Running it again changes nothing.
    """
    flagged = raw.withColumn("_merge", F.coalesce(mergeable, F.lit(False)))
    earliest = F.min(F.struct("broker_time", "kafka_partition", "kafka_offset", "topic", "msg_key"))
    by_payload = flagged.where(F.col("_merge")).groupBy("value").agg(earliest.alias("m")).select(
        "m.broker_time", "m.kafka_partition", "m.kafka_offset", "m.topic", "m.msg_key", "value"
    )
    by_offset = flagged.where(~F.col("_merge")).groupBy("kafka_partition", "kafka_offset").agg(
        F.first("broker_time").alias("broker_time"),
        F.first("topic").alias("topic"),
        F.first("msg_key").alias("msg_key"),
        F.first("value").alias("value"),
    )
    return by_payload.unionByName(by_offset).select(*ENVELOPE_COLUMNS)
