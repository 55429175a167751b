"""The saved spend model: one version per day of payments folded in.

Each version is a full table under ``folder/batch=<day>``, complete once Spark
has committed it. A run that breaks off leaves the version before in use, and a
day that has its version is never folded in again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.operators.scoring import merge_spend_statistics, spend_statistics
from payscreen.sources import sinks

HISTORY = 0


def learn(history: DataFrame, folder: str) -> None:
    """Save the first version, learned on the payment history, unless there is one."""
    sinks.write_once(spend_statistics(history), f"{folder}/batch={HISTORY}")


def fold_in(payments: DataFrame, folder: str, day: dt.date) -> None:
    """Save a new version: the latest one with the payments of ``day`` added.

    Days go in oldest first. A day before the latest version that has none of its own is refused.
    """
    versions = sinks.committed_batches(payments.sparkSession, folder)
    number = day.toordinal()
    if number in versions:
        return
    if not versions or number < max(versions):
        raise ValueError(f"{day} can't be folded into versions {sorted(versions)}")
    known = payments.sparkSession.read.parquet(versions[max(versions)])
    sinks.write_once(merge_spend_statistics(known, spend_statistics(payments)), f"{folder}/batch={number}")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version: user_id, n, mean and sd of ln(amount) for every user."""
    versions = sinks.committed_batches(spark, folder)
    return spark.read.parquet(versions[max(versions)])


def for_scoring(spark: SparkSession, folder: str, min_payments: int = 20) -> DataFrame:
    """The users of the latest version whose spend is known well enough for ``scoring.score_spend``."""
    return latest(spark, folder).where((F.col("n") >= min_payments) & (F.col("sd") >= 1e-6))
