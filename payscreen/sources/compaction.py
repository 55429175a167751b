"""Compaction of an alert archive that a stream fills with a small file per micro-batch and day.

The archive's own folder is only read: the stream may go on appending there.
Rewritten files go to ``folder/files``, and a list under ``folder/lists`` says
which of them are read in the place of which files. A list is in force once
Spark has committed it, so readers see the old files or the new ones, and a run
that breaks off changes nothing. Nothing is deleted; files that the latest list
marks as replaced are free to go once no reader uses them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.schemas import COMBINED_ALERT_COLUMNS, COMBINED_ALERT_SCHEMA
from payscreen.sources import sinks
from payscreen.sources.tables import materialize

FILE_BYTES = 128 << 20
ARCHIVE_SCHEMA = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in COMBINED_ALERT_SCHEMA)}, alert_date date"
ARCHIVE_COLUMNS = (*COMBINED_ALERT_COLUMNS, "alert_date")


def _key(file: str) -> str:
    """A file's name without its scheme, which Spark writes in several ways."""
    return urlsplit(file).path


def _latest_list(spark: SparkSession, folder: str) -> tuple[int, list[str], list[str]]:
    """Number of the latest list, files it replaces and files to read instead."""
    lists = sinks.committed_batches(spark, f"{folder}/lists")
    if not lists:
        return 0, [], []
    entries = spark.read.parquet(lists[max(lists)]).collect()
    return max(lists), [e.file for e in entries if e.replaced], [e.file for e in entries if not e.replaced]


def _read_with_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The archive's alerts, each with the ``_file`` that holds it and that file's ``_bytes``."""
    _, replaced, rewritten = _latest_list(spark, folder)
    appended = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    gone = {_key(f) for f in replaced}
    parts = []
    if not gone:
        parts.append(appended)
    elif fresh := [f for f in appended.inputFiles() if _key(f) not in gone]:
        parts.append(spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(*map(unquote, fresh)))
    if rewritten:
        parts.append(spark.read.schema(ARCHIVE_SCHEMA).option("basePath", f"{folder}/files").parquet(*map(unquote, rewritten)))
    merged = None
    for part in parts:
        rows = part.select(*ARCHIVE_COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))
        merged = rows if merged is None else merged.unionAll(rows)
    return merged


def read_archive(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """All alerts of the archive at ``path``, from rewritten files where ``folder`` has them."""
    return _read_with_files(spark, path, folder).select(*ARCHIVE_COLUMNS)


def _digest() -> Column:
    """A hash of one alert that tells a null from a missing neighbour."""
    return F.xxhash64(*ARCHIVE_COLUMNS, *[F.isnull(c) for c in ARCHIVE_COLUMNS])


def _by_file(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("alert_date", "_file", "_bytes").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum(_digest().cast("decimal(38,0)")).alias("digest")
    )


def _by_date(files: DataFrame) -> DataFrame:
    return files.groupBy("alert_date").agg(
        F.sum("alerts").alias("alerts"), F.sum("digest").alias("digest"), F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes")
    )


def compact(spark: SparkSession, path: str, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the dates with more files than their size needs; one row per date of the archive.

    Columns: alert_date, alerts, files_before, files_after. The alerts of each
    rewritten date are compared with those before by number and by the sum of
    their hashes; if any differ, the job fails and the old files stay in use.
    """
    current = _read_with_files(spark, path, folder)
    files = materialize(_by_file(current), "archive-files")
    before = _by_date(files).withColumn("needed", F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)))
    crowded = materialize(before.where(F.col("files") > F.col("needed")), "crowded-dates")
    if not crowded.isEmpty():
        _rewrite(current, files, crowded, folder)
    after = _by_date(_by_file(_read_with_files(spark, path, folder)))
    return before.alias("b").join(after.alias("a"), F.col("a.alert_date").eqNullSafe(F.col("b.alert_date"))).select(
        "a.alert_date", "a.alerts", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after")
    )


def _rewrite(current: DataFrame, files: DataFrame, crowded: DataFrame, folder: str) -> None:
    spark = current.sparkSession
    dates = crowded.select(F.col("alert_date").alias("_date"), "needed", "alerts", "digest")
    same_date = F.col("alert_date").eqNullSafe(F.col("_date"))
    # All alerts of one date and part meet in one task, which writes one file for them.
    part = F.pmod(_digest(), F.col("needed"))
    target = f"{folder}/files/rewrite={uuid.uuid4().hex}"
    rows = current.join(dates.select("_date", "needed"), same_date).repartition("alert_date", part)
    rows.select(*ARCHIVE_COLUMNS).write.partitionBy("alert_date").parquet(target)

    written = spark.read.schema(ARCHIVE_SCHEMA).parquet(target)
    check = written.groupBy("alert_date").agg(
        F.count(F.lit(1)).alias("found"), F.sum(_digest().cast("decimal(38,0)")).alias("found_digest")
    )
    equal = F.col("found").eqNullSafe(F.col("alerts")) & F.col("found_digest").eqNullSafe(F.col("digest"))
    if not dates.join(check, same_date, "full").where(~equal).isEmpty():
        raise RuntimeError(f"the rewritten alerts in {target} differ from the archive's; the old files stay in use")

    number, replaced, rewritten = _latest_list(spark, folder)
    merged = {_key(r["_file"]) for r in files.join(dates, same_date, "left_semi").select("_file").collect()}
    earlier = {_key(f) for f in rewritten}
    entries = [(f, True) for f in {*replaced, *(merged - earlier)}]
    entries += [(f, False) for f in rewritten if _key(f) not in merged]
    entries += [(f, False) for f in written.inputFiles()]
    sinks.write_once(spark.createDataFrame(entries, "file string, replaced boolean"), f"{folder}/lists/batch={number + 1}")
