"""Windowed measures on live streams, each window emitted once in append mode.

A window (or hour) is emitted when the watermark, the largest event time seen
minus the delay, passes its end; rows arriving later than the watermark are
dropped from the windowed measures, which bounds the state kept per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.operators import rules
from payscreen.streaming.users import pack, unpack, user_group


def user_minute_counts(decoded: DataFrame, duration: str = rules.DEFAULT_FREQUENCY_WINDOW) -> DataFrame:
    """Payments per user and tumbling window; the stream carries the watermark."""
    return rules.window_counts(decoded, duration)


def high_frequency(decoded: DataFrame) -> DataFrame:
    return rules.high_frequency(decoded)


def location_anomaly(decoded: DataFrame) -> DataFrame:
    return rules.location_anomaly(decoded)


def country_anomaly(decoded: DataFrame, lookup: DataFrame) -> DataFrame:
    return rules.country_anomaly(decoded, lookup)


def hourly_payment_volume(decoded: DataFrame) -> DataFrame:
    """Payments, distinct users and high-value payments per hour and currency.

    Two chained aggregations: the first keeps one row per (hour, currency,
    user), the second counts them. The state per hour is then one row per
    active user instead of a set that grows inside a single row.
    """
    timed = decoded.where(F.col("event_time").isNotNull())
    per_user = timed.groupBy(F.window("event_time", "1 hour").alias("hour"), "currency", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("amount") > F.lit(1000.0), F.lit(1))).alias("hv"),
    )
    per_hour = per_user.groupBy(F.col("hour"), "currency").agg(
        F.sum("n").cast("long").alias("payments"),
        F.count("user_id").cast("long").alias("users"),
        F.sum("hv").cast("long").alias("high_value"),
    )
    return per_hour.select(F.col("hour.start").alias("hour_start"), "currency", "payments", "users", "high_value")


def burst_sessions(decoded: DataFrame, gap: str = "60 seconds", small_amount: float = 5.0, min_payments: int = 2) -> DataFrame:
    """Activity sessions on a live stream, each emitted once the watermark closes it.

    Spark's session windows merge a user's payments while consecutive gaps
    are at most ``gap``; a session closes ``gap`` after its last payment and
    is emitted when the watermark passes that end. The state per user is the
    open sessions' partial aggregates, bounded however busy the user is.
    """
    rows = decoded.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    sessions = rows.groupBy("user_id", F.session_window("event_time", gap).alias("session")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("payments"),
        F.size(F.collect_set("location")).cast("long").alias("locations"),
        F.count(F.when(amount < F.lit(small_amount), F.lit(1))).cast("long").alias("small_payments"),
        F.sum(amount).alias("total_amount"),
    )
    return sessions.where(F.col("payments") >= F.lit(min_payments)).select(
        "user_id", "session_start", "session_end", "payments", "locations", "small_payments", "total_amount"
    )


_BURST_OUTPUT = "user_id string, transaction_id string, event_time timestamp, burst_count long"
_BURST_STATE = "seen binary"


def _burst_counter(window_micros: int, above: int):
    import numpy as np
    import pandas as pd

    def count(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True)
        held = [unpack(state.get[0])] if state.exists else []
        seen = pd.concat([*held, new[["user_id", "_t"]]], ignore_index=True)
        times, first = seen["_t"].to_numpy(dtype=np.int64), len(seen) - len(new)
        # Each user's moments in order, one user after the other, on one scale.
        begins = times[first:] - window_micros
        moments = np.unique(np.concatenate([times, begins]))
        offsets = pd.factorize(seen["user_id"])[0].astype(np.int64) * len(moments)
        places = offsets + np.searchsorted(moments, times)
        everything = np.sort(places)
        # Rows in (t - window, t]: those at or before t minus those at or before t - window.
        upto = np.searchsorted(everything, places[first:], side="right")
        before = np.searchsorted(everything, offsets[first:] + np.searchsorted(moments, begins), side="right")
        counts = upto - before
        hit = counts > above
        # Rows up to the watermark may still arrive, whatever the latest time seen.
        latest, watermark = int(times.max()), state.getCurrentWatermarkMs()
        state.update((pack(seen[times > watermark * 1000 - window_micros]),))
        # Evict once the watermark passes the group's last window; a timeout
        # may not lie behind the current watermark.
        state.setTimeoutTimestamp(max(latest // 1000 + window_micros // 1000, watermark + 1))
        if hit.any():
            out = new.loc[hit, ["user_id", "transaction_id", "event_time"]].copy()
            out["burst_count"] = counts[hit]
            yield out

    return count


def trailing_minute_bursts(decoded: DataFrame, window_micros: int = 60_000_000, above: int = 3) -> DataFrame:
    """Payments completing a burst of more than ``above`` by one user within a
    trailing window, flagged on the live stream as they arrive.

    Each payment is counted against the user's payments seen so far with
    event time in ``(t - window, t]``, itself and repeats included. The state
    per user is the event times from one window before the watermark on, all
    that a row still to come can count; the stream must carry a watermark.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    rows = decoded.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "transaction_id", "event_time", F.unix_micros("event_time").alias("_t")
    )
    return rows.withColumn("_group", user_group(F.col("user_id"))).groupBy("_group").applyInPandasWithState(
        _burst_counter(window_micros, above), _BURST_OUTPUT, _BURST_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
