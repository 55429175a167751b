"""Completeness of landed topic dumps, by their message offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "kafka_partition"]


def landed_offsets(messages: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Each offset once, with its number of rows and the chunk of offsets it lies in."""
    counted = messages.groupBy(*PARTITION, "kafka_offset").agg(F.count(F.lit(1)).alias("copies"))
    return counted.withColumn("chunk", F.floor(F.col("kafka_offset") / F.lit(chunk)))


def offset_gaps(offsets: DataFrame) -> DataFrame:
    """Unbroken runs of missing offsets: topic, partition, first and last missing offset.

    A topic has few partitions, so neighbours are compared within chunks of
    offsets, and then the edges of neighbouring chunks with each other.
    """
    def between(rows: DataFrame, keys: list[str], order: str, first: str, last: str) -> DataFrame:
        before = F.lag(last).over(Window.partitionBy(*keys).orderBy(order))
        return rows.withColumn("_before", before).where(F.col(first) > F.col("_before") + 1).select(
            *PARTITION, (F.col("_before") + 1).alias("first_missing"), (F.col(first) - 1).alias("last_missing")
        )

    edges = offsets.groupBy(*PARTITION, "chunk").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
    inside = between(offsets, [*PARTITION, "chunk"], "kafka_offset", "kafka_offset", "kafka_offset")
    return inside.unionByName(between(edges, PARTITION, "chunk", "first", "last"))


def landing_audit(offsets: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per topic and partition: offset span, messages, repeated rows, missing offsets and gaps."""
    landed = offsets.groupBy(*PARTITION).agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("copies"),
    )
    lost = gaps.groupBy(*PARTITION).agg(
        F.sum(F.col("last_missing") - F.col("first_missing") + 1).alias("missing"), F.count(F.lit(1)).alias("gaps")
    )
    return landed.join(lost, PARTITION, "left").fillna(0, ["missing", "gaps"])
