"""Session settings the screening jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every screening session should carry. Timestamps without an offset
# are UTC wall time, so the session zone must be UTC for windows, dates and
# hours to line up the same way everywhere.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder(app_name: str = "payscreen", master: str | None = None) -> SparkSession.Builder:
    """A SparkSession builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (a runtime setting, safe to change)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system every executor can reach); ``DataFrame.checkpoint`` is pointed at
    it if the context has no checkpoint folder yet. Only a local-mode session
    without the setting gets a fresh folder of its own, so that laptops and
    tests work.
    """
    root = _checkpoint_root(spark)
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payscreen-"))
    return _checkpoint_root(spark).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/payscreen/{name}-{uuid.uuid4().hex[:12]}"
