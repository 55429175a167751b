"""Delivery jobs: the alert archive, backfills and replays through the topics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.functions.codec import encode_alerts, encode_transactions
from payscreen.operators import missed, rules
from payscreen.session import use_utc, work_path
from payscreen.sources import sinks, tables
from payscreen.sources.topic import Topic, read_batch, write_batch


def fraud_screening_batch(spark: SparkSession, data_dir: str, archive_path: str | None = None,
                          alert_topic: Topic | None = None) -> DataFrame:
    """Backfill: all four rules over the whole history, written to a Parquet archive.

    No watermark applies, so late-loaded rows count in their windows. The
    archive is written by Spark's committer and read back as the result;
    alerts are optionally published to the alert topic too.
    """
    use_utc(spark)
    path = archive_path or work_path(spark, "backfill_archive")
    alerts = rules.screen(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))
    alerts.write.mode("errorifexists").parquet(path)
    archived = spark.read.parquet(path)
    if alert_topic is not None:
        write_batch(encode_alerts(archived), alert_topic)
    return archived


def alert_parquet_archive(spark: SparkSession, data_dir: str, archive_path: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Append combined alerts to a date-partitioned archive, exactly once.

    The alerts are appended under one batch id; appending the same batch
    again with the same checkpoint adds nothing, which the job does on
    purpose to show it. The archive is read back as the result.
    """
    use_utc(spark)
    root = work_path(spark, "alert_archive")
    path = archive_path or f"{root}/archive"
    ckpt = checkpoint or f"{root}/checkpoint"
    alerts = sinks.with_alert_date(
        rules.screen(tables.payments(spark, data_dir), tables.city_countries(spark, data_dir))
    )
    sinks.append_batch_to_archive(alerts, path, ckpt, batch_id="history")
    sinks.append_batch_to_archive(alerts, path, ckpt, batch_id="history")
    return spark.read.schema(alerts.schema).parquet(path)


def transaction_replay_publish(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish the stored payments as wire-format JSON messages.

    One keyless message per row, repeats kept. Without a topic, a new
    folder of JSON lines under the checkpoint root serves as the topic; the
    published messages are read back as (key, value).
    """
    use_utc(spark)
    target = topic or Topic("jsonl", work_path(spark, "transaction_replay"))
    write_batch(encode_transactions(tables.raw_payments(spark, data_dir)), target)
    published = read_batch(spark, target)
    return published.select(F.col("msg_key").alias("key"), "value")


def late_message_missed_alerts(spark: SparkSession, data_dir: str, archive_path: str | None = None,
                               checkpoint: str | None = None, alert_topic: Topic | None = None) -> DataFrame:
    """Windowed alerts that live screening missed because messages came too late, delivered after the fact.

    Meant for every night, over the landed topic. ``archive_path`` and its
    paired ``checkpoint`` name an archive of batch appends; alerts that it
    already holds are not delivered again. They are published before they are
    archived: a run that breaks off in between publishes them once more, and
    loses none.
    """
    use_utc(spark)
    root = work_path(spark, "missed_alerts")
    path, checkpoint = archive_path or f"{root}/archive", checkpoint or f"{root}/checkpoint"
    decoded = tables.materialize(tables.decoded_payment_events(spark, data_dir), "decoded_topic")
    found = tables.materialize(missed.missed_alerts(decoded, tables.city_countries(spark, data_dir)), "missed_alerts")

    alerts = sinks.with_alert_date(missed.as_combined_alerts(found))
    sinks.archive_staged(alerts, path, checkpoint)
    if sinks.exists(spark, path):
        known = spark.read.schema(alerts.schema).parquet(path).alias("known")
        same = [F.col(f"known.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("fraud_type", "user_id", "window_start")]
        alerts = alerts.alias("new").join(known, same, "left_anti")
    new = tables.materialize(alerts, "undelivered_alerts")
    write_batch(encode_alerts(new), alert_topic or Topic("jsonl", f"{root}/alert_topic"))
    sinks.append_batch_to_archive(new, path, checkpoint, batch_id=uuid.uuid4().hex)
    return found.select("fraud_type", "user_id", "window_start", "timely_count", "full_count", "reason")
