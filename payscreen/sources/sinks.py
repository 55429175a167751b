"""Alert sinks: Parquet archive, console, and idempotent batch appends."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.functions.timeparse import utc_date


def with_alert_date(alerts: DataFrame) -> DataFrame:
    """Add ``alert_date``, the UTC date of ``alert_time`` (the archive partition)."""
    return alerts.withColumn("alert_date", utc_date(F.col("alert_time")))


def archive_stream(
    alerts: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    query_name: str | None = None,
    trigger: dict | None = None,
):
    """Append a stream to a Parquet folder with Spark's exactly-once file sink.

    The checkpoint must stay paired with the folder: the sink's own log in
    ``path/_spark_metadata`` records which micro-batches are committed, so a
    restart on the same checkpoint neither loses nor repeats rows.
    """
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def console_stream(alerts: DataFrame, checkpoint: str, query_name: str | None = None, trigger: dict | None = None):
    """Print every alert of each micro-batch to the driver's console, one JSON line each.

    The lines reach the driver compressed, one partition of the batch at a time.
    """

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"block": [zlib.compress("\n".join(frame["line"]).encode())]})

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        lines = batch.select(F.to_json(F.struct("*")).alias("line"))
        for block in lines.mapInPandas(compress, "block binary").toLocalIterator():
            print(zlib.decompress(block[0]).decode())

    writer = alerts.writeStream.foreachBatch(show).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The committed attempt folder under ``batch_dir`` (one holding
    ``_SUCCESS``), or None. Attempts that failed half way are ignored."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(batch_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    for status in fs.listStatus(p):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return status.getPath().toString()
    return None


def failed_attempts(spark: SparkSession, root: str) -> list[str]:
    """Names of the attempt folders under ``root/batch=<id>`` that were never committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{root}/batch=*/attempt=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.globStatus(pattern)]
    return [p.getName() for p in found if not fs.exists(path(p, "_SUCCESS"))]


def write_once(df: DataFrame, batch_dir: str) -> str:
    """Write ``df`` under ``batch_dir`` unless a committed attempt exists.

    Each attempt gets a fresh sub-folder, so a retry never touches what an
    earlier, failed attempt left behind. Returns the committed folder.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, batch_dir)
    if done:
        return done
    target = f"{batch_dir}/attempt={uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed ``batch=<id>`` folders under ``root``, by batch id."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    if not fs.exists(p):
        return out
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = committed_attempt(spark, status.getPath().toString())
            if done:
                out[int(name.split("=", 1)[1])] = done
    return out


def append_batch_to_archive(
    alerts: DataFrame,
    path: str,
    checkpoint: str,
    batch_id: str,
    partition_by: tuple[str, ...] = ("alert_date",),
) -> None:
    """Append one batch of alerts to a Parquet archive exactly once.

    The batch is first landed under ``checkpoint/staged/batch=<id>``; then a
    streaming query moves every landed batch it has not yet seen into the
    archive through the exactly-once file sink. Appending the same batch id
    again, under the same checkpoint, adds nothing; a run that failed half
    way is completed by the next call.
    """
    write_once(alerts, f"{checkpoint}/staged/batch={batch_id}")
    archive_staged(alerts, path, checkpoint, partition_by)


def archive_staged(alerts: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ("alert_date",)) -> None:
    """Move every landed batch that the archive lacks into it; ``alerts`` gives their columns."""
    spark = alerts.sparkSession
    staged_root = f"{checkpoint}/staged"
    if not exists(spark, staged_root):
        return
    landed = spark.readStream.schema(alerts.schema).option("recursiveFileLookup", "false").parquet(f"{staged_root}/*/*/")
    attempt = F.regexp_extract(F.col("_metadata.file_path"), "attempt=[0-9a-f]+", 0)
    landed = landed.where(~attempt.isin(failed_attempts(spark, staged_root)))
    query = archive_stream(landed.select(*alerts.columns), path, f"{checkpoint}/archive", partition_by, trigger={"availableNow": True})
    query.awaitTermination()
