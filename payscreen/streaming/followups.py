"""What went through after an alert: live alerts joined with the same user's next payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.functions.codec import decode_alerts, decode_transactions
from payscreen.operators.rules import DEFAULT_HIGH_VALUE
from payscreen.streaming.topics import drop_replayed_copies

#: A user's payments are spread over this many tasks, since one user may hold a large share of them.
SPREAD = 8


def alert_followups(raw_alerts: DataFrame, raw_payments: DataFrame, within: str = "10 minutes", delay: str = "1 minute", high_value: float = DEFAULT_HIGH_VALUE) -> DataFrame:
    """Alerts that were followed by payments of the same user ``within`` a time, by broker time.

    Both topics are streams of raw messages; replayed copies count once. Each
    alert comes out once, when no more payment can follow it. Alerts and
    payments are held only until the two watermarks, ``delay`` behind each
    topic, rule out a match, so the state is bounded by time.

    They meet by user and by stretch of time, as long as ``within``: an alert's
    payments lie in its own stretch or the next. A payment is so compared with
    the user's alerts of two stretches, not with all that a micro-batch holds.
    """
    length = F.expr(f"unix_micros(timestamp_seconds(0) + interval {within})")

    def stretch(time: str) -> Column:
        return F.floor(F.unix_micros(time) / length)

    alerts = decode_alerts(drop_replayed_copies(raw_alerts, delay)).where("user_id is not null and fraud_type is not null")
    alerts = alerts.select(
        "kafka_partition", "kafka_offset", "broker_time", "user_id", "fraud_type", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")
    ).select("*", F.explode(F.array(stretch("broker_time"), stretch("broker_time") + 1)).alias("stretch"))
    payments = decode_transactions(drop_replayed_copies(raw_payments, delay)).where("user_id is not null")
    payments = payments.select(
        F.col("broker_time").alias("paid_at"),
        F.col("user_id").alias("payer"),
        (F.col("amount") > high_value).alias("high"),
        F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(SPREAD)).cast("int").alias("paid_share"),
        stretch("broker_time").alias("paid_stretch"),
    )
    follows = F.expr(
        "user_id = payer and share = paid_share and stretch = paid_stretch "
        f"and paid_at > broker_time and paid_at <= broker_time + interval {within}"
    )
    met = alerts.join(payments, follows).drop("paid_at", "payer", "paid_share", "share", "paid_stretch", "stretch")
    return met.groupBy("kafka_partition", "kafka_offset", "broker_time", "user_id", "fraud_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("high"), F.lit(1))).alias("high_value")
    )
