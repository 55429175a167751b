"""The dashboard feed kept current from the alert topic.

After every micro-batch a new snapshot of the latest ``n`` alerts is written
to ``<root>/feed/batch=<id>``, computed from the newest committed snapshot
before that batch plus the batch itself, and the two counters to
``<root>/summary/batch=<id>``. A replayed batch recomputes from the same
inputs and finds its snapshot already committed, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscreen.operators import feed
from payscreen.sources import sinks
from payscreen.streaming.topics import decoded_alert_stream

STREAM_FEED_COLUMNS = (
    "fraud_type", "user_id", "transaction_id", "amount", "currency", "location", "reason",
    "window_start", "count", "location_count", "country_count", "alert_time", "received_at",
)


def _previous_snapshot(spark, root: str, batch_id: int) -> str | None:
    """The committed snapshot of the batch before ``batch_id``.

    A batch commits only after its snapshot is written, so the snapshot of
    ``batch_id - 1`` exists for every later batch; it is looked up directly,
    and the folder is listed only if it is missing (never in normal runs).
    """
    if batch_id == 0:
        return None
    direct = sinks.committed_attempt(spark, f"{root}/feed/batch={batch_id - 1}")
    if direct:
        return direct
    earlier = {b: p for b, p in sinks.committed_batches(spark, f"{root}/feed").items() if b < batch_id}
    return earlier[max(earlier)] if earlier else None


def _update(root: str, n: int):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = feed.stamp_received(batch.where(F.col("fraud_type").isNotNull())).select(*STREAM_FEED_COLUMNS)
        prior_path = _previous_snapshot(spark, root, batch_id)
        candidates = stamped
        if prior_path:
            prior = spark.read.parquet(prior_path).select(*STREAM_FEED_COLUMNS)
            candidates = prior.unionByName(stamped)
        snapshot = feed.recent_alerts(candidates, n, columns=STREAM_FEED_COLUMNS)
        committed = sinks.write_once(snapshot, f"{root}/feed/batch={batch_id}")
        sinks.write_once(feed.feed_summary(spark.read.parquet(committed)), f"{root}/summary/batch={batch_id}")

    return update


def start_feed(raw: DataFrame, root: str, checkpoint: str, n: int = feed.FEED_SIZE, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest ``n`` alerts and the counters current as alerts arrive."""
    writer = decoded_alert_stream(raw).writeStream.foreachBatch(_update(root, n)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_feed(spark, root: str) -> DataFrame | None:
    """The newest committed feed snapshot, or None before the first batch."""
    done = sinks.committed_batches(spark, f"{root}/feed")
    return spark.read.parquet(done[max(done)]) if done else None


def latest_summary(spark, root: str) -> DataFrame | None:
    done = sinks.committed_batches(spark, f"{root}/summary")
    return spark.read.parquet(done[max(done)]) if done else None
