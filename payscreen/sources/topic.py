"""Message topics as DataFrames, batch or streaming.

A topic is a Spark source or sink plus options. In production it is Kafka
(the ``spark-sql-kafka-0-10`` connector must be on the classpath); a landed
dump of a topic is a Parquet folder with the envelope columns; a folder of
JSON lines serves as a lightweight topic for replays and tests. Every reader
returns the same envelope columns: kafka_partition, kafka_offset,
broker_time, topic, msg_key, value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where messages live.

    ``kind`` is ``"kafka"`` (``name`` is the topic, ``options`` carry
    ``kafka.bootstrap.servers`` and the like), ``"landed"`` (``name`` is a
    folder of Parquet files with the envelope columns) or ``"jsonl"``
    (``name`` is a folder of text files, one JSON message per line).
    """

    kind: str
    name: str
    options: dict = field(default_factory=dict)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def _from_lines(df: DataFrame, topic_name: str) -> DataFrame:
    return df.select(
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("broker_time"),
        F.lit(topic_name).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def read_stream(
    spark: SparkSession,
    topic: Topic,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a streaming DataFrame of envelope columns.

    ``starting`` is the Kafka starting offset used when the query has no
    checkpoint yet (``"earliest"`` or ``"latest"``); afterwards the
    checkpoint decides. ``max_per_trigger`` caps offsets (Kafka) or files
    (folders) per micro-batch.
    """
    if topic.kind == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic.name).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    reader = spark.readStream
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    for k, v in topic.options.items():
        reader = reader.option(k, v)
    if topic.kind == "landed":
        return reader.schema(ENVELOPE_SCHEMA).parquet(topic.name).select(*ENVELOPE_COLUMNS)
    if topic.kind == "jsonl":
        return _from_lines(reader.text(topic.name), topic.name)
    raise ValueError(f"unknown topic kind {topic.kind!r}")


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read everything a topic holds as a batch DataFrame of envelope columns."""
    if topic.kind == "kafka":
        reader = spark.read.format("kafka").option("subscribe", topic.name)
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    if topic.kind == "landed":
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic.name).select(*ENVELOPE_COLUMNS)
    if topic.kind == "jsonl":
        return _from_lines(spark.read.text(topic.name), topic.name)
    raise ValueError(f"unknown topic kind {topic.kind!r}")


def write_batch(messages: DataFrame, topic: Topic) -> None:
    """Publish a batch of (key, value) messages to a topic."""
    if topic.kind == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", topic.name)
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
    elif topic.kind == "jsonl":
        messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(topic.name)
    else:
        raise ValueError(f"cannot publish to a topic of kind {topic.kind!r}")


def write_stream(messages: DataFrame, topic: Topic, checkpoint: str, query_name: str | None = None, trigger: dict | None = None):
    """Publish a stream of (key, value) messages; returns the started query.

    Kafka delivery is at-least-once; a JSON-lines folder is written by the
    file sink, exactly once per checkpoint.
    """
    if topic.kind == "kafka":
        writer = messages.select("key", "value").writeStream.format("kafka").option("topic", topic.name)
        for k, v in topic.options.items():
            writer = writer.option(k, v)
    elif topic.kind == "jsonl":
        writer = messages.select(F.col("value").cast("string").alias("value")).writeStream.format("text").option("path", topic.name)
    else:
        raise ValueError(f"cannot publish to a topic of kind {topic.kind!r}")
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
