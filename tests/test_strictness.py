"""Malformed messages, console output of large batches and half-written archive batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from payscreen.functions import codec
from payscreen.sources import sinks


def _messages(spark, texts):
    return spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "kafka_offset int, value binary")


def test_only_a_single_json_object_decodes(spark):
    good = '{"user_id":"u1","amount":5,"timestamp":"2026-03-04T10:12:33Z"}'
    bad = [good + " trailing", good + good, f"{good},{good}", f"[{good}]", "null", "", "7", good[:-1]]
    out = codec.decode_transactions_checked(_messages(spark, [good, "{}", *bad]), ("kafka_offset",)).orderBy("kafka_offset").collect()
    assert [r.user_id for r in out] == ["u1"] + [None] * (1 + len(bad))
    assert [r.is_object for r in out] == [True, True] + [False] * len(bad)
    alerts = codec.decode_alerts(_messages(spark, ['{"fraud_type":"high_value"} x']), ("kafka_offset",)).first()
    assert alerts.fraud_type is None


def test_a_time_with_a_trailing_newline_is_no_time(spark):
    rows = codec.decode_transactions(_messages(spark, ['{"timestamp":"2026-03-04T10:12:33Z\\n"}']), ("kafka_offset",))
    assert rows.first().event_time is None


def test_every_alert_of_a_large_batch_is_printed(spark, scratch, capfd):
    spark.range(2500).withColumn("note", F.lit("alert")).coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long, note string").parquet(f"{scratch}/in")
    sinks.console_stream(stream, f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert capfd.readouterr().out.count('"note":"alert"') == 2500


def test_alerts_reach_the_console_compressed(spark, scratch, capfd, monkeypatch):
    received, frame = [], type(spark.range(1))
    fetch = frame.toLocalIterator

    def counted(df, *args):
        for row in fetch(df, *args):
            received.append(len(row[0]))
            yield row

    monkeypatch.setattr(frame, "toLocalIterator", counted)
    spark.range(2500).withColumn("note", F.lit("höher")).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long, note string").parquet(f"{scratch}/in")
    sinks.console_stream(stream, f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    printed = capfd.readouterr().out
    assert sorted(line for line in printed.splitlines() if line.startswith("{")) == sorted(f'{{"id":{i},"note":"höher"}}' for i in range(2500))
    assert 0 < sum(received) < len(printed) / 4


def test_a_half_written_attempt_adds_no_rows(spark, scratch):
    alerts = spark.createDataFrame([("u1", "2026-03-04")], "user_id string, alert_date string")
    failed = f"{scratch}/checkpoint/staged/batch=1/attempt=0123456789ab"
    alerts.write.parquet(failed)
    os.remove(f"{failed}/_SUCCESS")
    for _ in range(2):
        sinks.append_batch_to_archive(alerts, f"{scratch}/archive", f"{scratch}/checkpoint", "1")
    assert spark.read.parquet(f"{scratch}/archive").count() == 1
