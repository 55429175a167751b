"""Which transaction rows the event-time watermark drops, per micro-batch.

Spark's windowed operators drop a row once the row's window has closed: when
the window's end is not after the watermark used for late rows in that
micro-batch. That is the watermark computed at the end of the micro-batch two
before it (the largest event time seen up to then, minus the delay). A row
behind the watermark in a window still open counts. This report applies the
same rule to the same stream, batch by batch, and lists the rows lost, the
watermark that dropped them and the rules that miss them: a late row can be
lost to the one-minute rule and still count in its five minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscreen.functions.codec import decode_transactions
from payscreen.schemas import COUNTRY_ANOMALY, HIGH_FREQUENCY, LOCATION_ANOMALY
from payscreen.sources import sinks

DELAY_MICROS = 60_000_000
#: The windows of the frequency rule and of the two place rules.
FREQUENCY_WINDOW_MICROS, PLACE_WINDOW_MICROS = 60_000_000, 300_000_000


def lost_rules(cut_micros: int) -> Column:
    """The windowed rules that no longer count a row under a watermark, as an array of alert types."""
    t = F.unix_micros("event_time")

    def closed(window_micros: int) -> Column:
        return t - F.pmod(t, F.lit(window_micros)) + F.lit(window_micros) <= F.lit(cut_micros)

    every = F.array(F.lit(HIGH_FREQUENCY), F.lit(LOCATION_ANOMALY), F.lit(COUNTRY_ANOMALY))
    return F.when(closed(PLACE_WINDOW_MICROS), every).when(closed(FREQUENCY_WINDOW_MICROS), F.array(F.lit(HIGH_FREQUENCY)))


def _max_event_micros(df: DataFrame):
    """The batch's largest event time in microseconds: one number to the driver."""
    return df.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]


def start_late_row_report(raw: DataFrame, root: str, checkpoint: str, delay_micros: int = DELAY_MICROS,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the report over a transaction stream.

    Each micro-batch writes the largest event time seen so far to
    ``root/maxima`` (so a batch reads one earlier value, not all of them) and
    its dropped rows to ``root/dropped``; both writes are once per batch id,
    so a replayed batch adds nothing.
    """
    def cumulative_max(spark, batch_id: int):
        """Largest event time over batches up to ``batch_id`` (stored per batch)."""
        if batch_id < 0:
            return None
        path = sinks.committed_attempt(spark, f"{root}/maxima/batch={batch_id}")
        if path is None:
            return None
        return spark.read.parquet(path).first()["max_event_micros"]

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read twice below: for the largest time and for the late rows.
        decoded = decode_transactions(batch).select("kafka_partition", "kafka_offset", "user_id", "event_time").persist()
        own = _max_event_micros(decoded)
        before = cumulative_max(spark, batch_id - 1)
        running = max([m for m in (own, before) if m is not None], default=None)
        sinks.write_once(
            spark.createDataFrame([(batch_id, running)], "batch_id long, max_event_micros long"),
            f"{root}/maxima/batch={batch_id}",
        )
        # Rows are dropped against the watermark of two batches back.
        bound = cumulative_max(spark, batch_id - 2)
        if bound is None:
            late = decoded.limit(0).withColumn("lost_rules", lost_rules(0))
            watermark = F.lit(None).cast("timestamp")
        else:
            cut = max(bound - delay_micros, 0)
            watermark = F.timestamp_micros(F.lit(cut))
            late = decoded.withColumn("lost_rules", lost_rules(cut)).where(F.col("lost_rules").isNotNull())
        rows = late.select(
            F.lit(batch_id).cast("long").alias("batch_id"), "kafka_partition", "kafka_offset", "user_id",
            "event_time", watermark.alias("watermark"), "lost_rules",
        )
        sinks.write_once(rows, f"{root}/dropped/batch={batch_id}")
        decoded.unpersist()

    writer = raw.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dropped rows of every committed batch, with the batch's drop count."""
    done = sinks.committed_batches(spark, f"{root}/dropped")
    if not done:
        schema = "batch_id long, kafka_partition int, kafka_offset long, user_id string, event_time timestamp, watermark timestamp, lost_rules array<string>, dropped_in_batch long"
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*done.values())
    counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("dropped_in_batch"))
    return rows.join(counts, "batch_id")

