"""Summaries that answer many questions at once: daily user sketches, totals at every level, expected hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscreen.functions.timeparse import utc_date, utc_hour_start
from payscreen.operators.lookup import attach_country
from payscreen.sources.sinks import exists


def save_user_sketches(tx: DataFrame, path: str) -> None:
    """Append one summary per UTC day to the table at ``path``: payments and a sketch of the users.

    Days that the table holds already stay as they are. Sketches have a few
    kilobytes, however many users a day has.
    """
    days = tx.where(F.col("event_time").isNotNull()).withColumn("day", utc_date(F.col("event_time")))
    if exists(tx.sparkSession, path):
        saved = tx.sparkSession.read.parquet(path).select(F.col("day").alias("saved")).distinct()
        days = days.join(saved, F.col("day") == F.col("saved"), "left_anti")
    sketches = days.groupBy("day").agg(F.count(F.lit(1)).alias("payments"), F.hll_sketch_agg("user_id", F.lit(12)).alias("users"))
    sketches.write.mode("append").parquet(path)


def users_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Payments and distinct users of each day, week (from Monday) and month, from saved sketches alone.

    The number of users is off by about 2 %, and nearly exact while it is small.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")], F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    each = spark.read.parquet(path).select("payments", "users", F.explode(periods).alias("p"))
    return each.groupBy("p").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_approx"), F.sum("payments").alias("payments")).select(
        "p.period", "p.period_start", "users_approx", "payments"
    )


def alert_totals(alerts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Alerts and distinct users by day, type, country and currency, with every subtotal.

    ``level`` adds up which columns a row totals over: 8 the day, 4 the type, 2
    the country, 1 the currency. It tells a total from a null value.
    """
    dims = ["day", "fraud_type", "country", "currency"]
    rows = attach_country(alerts, lookup).withColumn("day", utc_date(F.col("alert_time")))
    # First one row per user, so that only these are repeated for the 16 levels.
    users = rows.groupBy(*dims, "user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = users.cube(*dims).agg(F.grouping_id().cast("int").alias("level"), F.sum("n").alias("alerts"), F.count_distinct("user_id").alias("users"))
    return totals.select("level", *dims, "alerts", "users")


def hourly_anomalies(tx: DataFrame, first: dt.date, weeks: int = 5, beyond: float = 3.0) -> DataFrame:
    """Hours with far more or fewer payments than their week, weekday and hour lead one to expect, per currency.

    The log of each hour's payments is fitted by its week's mean and that of its
    hour of the week; ``z`` is the distance from the fit in standard
    deviations. Hours without payments count, from ``first`` (a Monday) on.
    """
    hours = 168 * weeks
    begin = int(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc).timestamp())
    hour = F.floor((F.unix_seconds(utc_hour_start(F.col("event_time"))) - begin) / 3600)
    counted = tx.where("currency is not null and event_time is not null").groupBy(F.upper("currency").alias("currency"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.where(F.col("hour").between(0, hours - 1))
    # One row per currency with all its hours, 840 numbers for five weeks.
    held = counted.groupBy("currency").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("held"))
    filled = held.select("currency", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long"))).alias("hour"), "held")
    each = filled.select("currency", "hour", F.coalesce(F.try_element_at("held", F.col("hour")), F.lit(0)).alias("payments"))
    each = each.withColumn("y", F.log1p("payments")).withColumn("week", F.floor(F.col("hour") / 168)).withColumn("slot", F.col("hour") % 168)
    mean = lambda *keys: F.avg("y").over(Window.partitionBy(*keys))
    fitted = each.withColumn("fit", mean("currency", "week") + mean("currency", "slot") - mean("currency"))
    off = fitted.withColumn("sd", F.sqrt(F.avg((F.col("y") - F.col("fit")) ** 2).over(Window.partitionBy("currency")))).where(F.col("sd") >= 1e-6)
    found = off.withColumn("z", (F.col("y") - F.col("fit")) / F.col("sd")).where(F.abs("z") > beyond)
    return found.select("currency", F.timestamp_seconds(F.col("hour") * 3600 + begin).alias("hour_start"), "payments", (F.exp("fit") - 1).alias("expected"), "z")

