"""Live pipelines around the topics: landing, de-duplication, alert readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscreen.functions.codec import decode_alerts, decode_transactions_checked
from payscreen.functions.timeparse import utc_date
from payscreen.sources import sinks

DEDUP_DELAY = "2 hours"

LANDED_COLUMNS = (
    "kafka_partition", "kafka_offset", "broker_time", "user_id", "transaction_id", "amount",
    "currency", "timestamp", "location", "method", "event_time", "event_date",
)


def drop_replayed_copies(raw: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """Drop later copies of a (partition, offset) on a live topic.

    State is keyed by (partition, offset, broker_time) under a watermark on
    broker time, so it is evicted once the broker clock has moved ``delay``
    past a message; a copy arriving after that is late and dropped as well.
    Retries with new offsets are kept.
    """
    return raw.withWatermark("broker_time", delay).dropDuplicates(["kafka_partition", "kafka_offset", "broker_time"])


def split_landing(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded rows to land, and malformed messages (not JSON objects) to quarantine."""
    checked = decode_transactions_checked(raw, keep=("kafka_partition", "kafka_offset", "broker_time", "value"))
    landed = checked.where(F.col("is_object")).withColumn("event_date", utc_date(F.col("event_time")))
    quarantined = checked.where(~F.col("is_object")).select("kafka_partition", "kafka_offset", "broker_time", "value")
    return landed.select(*LANDED_COLUMNS), quarantined


def start_landing(raw: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Land a transaction stream as a Parquet table partitioned by event date.

    Two exactly-once file sinks with their own checkpoints: the typed table
    and the quarantine of malformed messages. Together they hold every input
    message exactly once.
    """
    landed, quarantined = split_landing(raw)
    return [
        sinks.archive_stream(landed, table_path, f"{checkpoint_root}/landed", ("event_date",), trigger=trigger),
        sinks.archive_stream(quarantined, quarantine_path, f"{checkpoint_root}/quarantine", trigger=trigger),
    ]


def decoded_alert_stream(raw: DataFrame) -> DataFrame:
    """Alert topic messages decoded into combined alert columns; malformed ones give nulls."""
    return decode_alerts(raw)


def alert_totals(alerts: DataFrame) -> DataFrame:
    """Lifetime alerts per type and the latest alerted moment (a running aggregate)."""
    return alerts.where(F.col("fraud_type").isNotNull()).groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("alert_time").alias("last_alert_time")
    )


def start_alert_totals(alerts: DataFrame, snapshot_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep lifetime totals current: after every micro-batch, the full totals
    table (one row per alert type) is written to ``snapshot_root/batch=<id>``.

    A replayed batch finds its snapshot already committed and skips it.
    """
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(batch, f"{snapshot_root}/batch={batch_id}")

    writer = alert_totals(alerts).writeStream.outputMode("complete").foreachBatch(write_snapshot).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_snapshot(spark, snapshot_root: str) -> DataFrame | None:
    """The newest committed snapshot written by a snapshotting stream, or None."""
    done = sinks.committed_batches(spark, snapshot_root)
    if not done:
        return None
    return spark.read.parquet(done[max(done)])


def start_alert_reader(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode every alert message that arrives and append it to a Parquet folder.

    Where the reader starts on first run is set on ``raw`` (for Kafka,
    ``startingOffsets=latest``); after that the checkpoint decides, so a
    restart resumes where it stopped. Malformed messages become rows of
    nulls and never stop the stream.
    """
    return sinks.archive_stream(decoded_alert_stream(raw), path, checkpoint, trigger=trigger)


def start_spend_scoring(raw: DataFrame, model: DataFrame, path: str, checkpoint: str, above: float = 3.0,
                        trigger: dict | None = None) -> StreamingQuery:
    """Score live payments against a saved per-user spend model.

    ``model`` is the saved table (read with ``spark.read``); the stream-static
    join looks each payment's user up in it, and payments more than ``above``
    deviations over the user's usual log amount are appended to ``path``.
    """
    from payscreen.functions.codec import decode_transactions
    from payscreen.operators.scoring import score_spend

    scored = score_spend(decode_transactions(raw), model, above)
    return sinks.archive_stream(scored, path, checkpoint, trigger=trigger)
