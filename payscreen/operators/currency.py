"""The high-value rule on amounts in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions.text import high_value_reason
from payscreen.functions.timeparse import utc_date
from payscreen.operators import rules
from payscreen.schemas import HIGH_VALUE, TRANSACTION_FIELDS


def with_usd_amount(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_rate``, the latest published by the payment's UTC day, and ``amount_usd``.

    Currencies match in any letter case. A payment without a rate keeps its
    amount as it is. Each rate becomes a span of days, so a payment meets at
    most one row of the rates.
    """
    day = Window.partitionBy("_currency").orderBy("rate_date")
    spans = rates.select(F.upper("currency").alias("_currency"), "rate_date", "usd_rate").distinct().withColumn(
        "_until", F.lead("rate_date").over(day)
    )
    paid = utc_date(F.col("event_time"))
    valid = (paid >= F.col("rate_date")) & (F.col("_until").isNull() | (paid < F.col("_until")))
    rated = tx.join(spans, (F.upper(tx["currency"]) == F.col("_currency")) & valid, "left")
    amount = F.col("amount") * F.coalesce(F.col("usd_rate"), F.lit(1.0))
    return rated.withColumn("amount_usd", amount).drop("_currency", "_until", "rate_date")


def high_value_in_usd(tx: DataFrame, rates: DataFrame, above: float = rules.DEFAULT_HIGH_VALUE) -> DataFrame:
    """One alert per payment worth more than ``above`` US dollars; NaN alerts, null does not."""
    hits = with_usd_amount(tx, rates).where(F.col("amount_usd") > F.lit(above))
    hits = hits.select(*TRANSACTION_FIELDS, "event_time", "usd_rate", "amount_usd")
    return rules.tag_alerts(hits, HIGH_VALUE, high_value_reason(F.col("amount_usd")))
