"""Trailing-window measures per user that stay parallel under heavy skew.

A trailing window ("payments of this user in the last minute") is usually
written as a window function partitioned by user. That sends all of one
user's rows to one task, and a shared corporate card can hold a large share
of all payments. Here every measure is instead computed per (user, time
bucket): the bucket is several times longer than the trailing window, and the
few intervals that cross into the next bucket are split at the boundary, so
each bucket can be evaluated on its own.

Counting uses a sweep: each contributing row becomes an interval
``[start, end)`` (+1 at start, -1 at end) and each probe reads the running
sum at its time. A running sum costs O(1) per row, unlike a sliding frame
that re-aggregates the whole frame for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
PAYMENTS_PER_TASK = 100_000


def _floor_div(x: Column, step: int) -> Column:
    return ((x - F.pmod(x, F.lit(step))) / F.lit(step)).cast("long")


def interval_coverage(
    rows: DataFrame,
    keys: list[str],
    at: Column | None,
    start: Column | None,
    end: Column | None,
    bucket_micros: int,
    payload: list[str],
) -> DataFrame:
    """For each probe, how many intervals of the same key cover its time.

    Every row of ``rows`` may carry a probe (time ``at``, in microseconds) and
    an interval ``[start, end)`` (microseconds, at most ``bucket_micros``
    long). The result holds one row per probe: ``keys``, ``payload`` and
    ``coverage``, the number of intervals with ``start <= at < end``.

    Rows are partitioned by key and bucket only; an interval that crosses a
    bucket boundary is split in two, so no partition needs data from another.
    """
    b = bucket_micros
    probe_time = at if at is not None else F.lit(None).cast("long")
    s = start if start is not None else F.lit(None).cast("long")
    e = end if end is not None else F.lit(None).cast("long")
    frame = rows.select(
        *keys,
        *payload,
        probe_time.alias("_at"),
        s.alias("_s"),
        e.alias("_e"),
    )
    has_interval = F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_e") > F.col("_s"))
    b0 = _floor_div(F.col("_s"), b)
    crosses = _floor_div(F.col("_e") - F.lit(1), b) > b0
    next_start = (b0 + F.lit(1)) * F.lit(b)
    # An interval that opens at its own probe's time rides on the probe row
    # (delta +1), so such a row costs two events instead of three.
    merged = has_interval & F.col("_at").isNotNull() & (F.col("_s") == F.col("_at"))

    def event(bucket: Column, time: Column, delta, kind: int, cond: Column, with_payload: bool) -> Column:
        d = delta if isinstance(delta, Column) else F.lit(delta)
        fields = [bucket.alias("bucket"), time.alias("time"), F.lit(kind).alias("kind"), d.alias("delta")]
        for p in payload:
            fields.append((F.col(p) if with_payload else F.lit(None).cast(rows.schema[p].dataType)).alias(p))
        return F.when(cond, F.struct(*fields))

    events = F.array(
        event(_floor_div(F.col("_at"), b), F.col("_at"), F.when(merged, F.lit(1)).otherwise(F.lit(0)), 1,
              F.col("_at").isNotNull(), True),
        event(b0, F.col("_s"), 1, 0, has_interval & ~merged, False),
        event(b0, F.col("_e"), -1, 0, has_interval & ~crosses, False),
        event(b0 + F.lit(1), next_start, 1, 0, has_interval & crosses, False),
        event(b0 + F.lit(1), F.col("_e"), -1, 0, has_interval & crosses, False),
    )
    exploded = frame.select(*keys, F.explode(F.filter(events, lambda x: x.isNotNull())).alias("ev")).select(
        *keys, "ev.*"
    )
    # A running sum over all rows up to and including the probe's time: the
    # range frame takes in every event at that time, so intervals opening at
    # the probe's time count and those closing at it do not.
    w = (
        Window.partitionBy(*keys, "bucket")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = exploded.withColumn("coverage", F.sum("delta").over(w))
    return swept.where(F.col("kind") == F.lit(1)).select(*keys, *payload, F.col("coverage").cast("long"))


def trailing_counts(
    tx: DataFrame,
    window_micros: int = MINUTE_MICROS,
    bucket_micros: int | None = None,
    payload: list[str] = ("transaction_id", "event_time"),
) -> DataFrame:
    """Per payment, the number of the same user's payments in ``(t - window, t]``.

    The row itself and exact repeats count. Rows with a null user or event
    time are left out. Output: user_id, ``payload``, burst_count.
    """
    bucket = bucket_micros or 10 * window_micros
    rows = tx.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    t = F.unix_micros(F.col("event_time"))
    out = interval_coverage(
        rows, ["user_id"], at=t, start=t, end=t + F.lit(window_micros), bucket_micros=bucket, payload=list(payload)
    )
    return out.withColumnRenamed("coverage", "burst_count")


def trailing_distinct(
    tx: DataFrame,
    column: str,
    window_micros: int,
    bucket_micros: int | None = None,
    payload: list[str] = ("transaction_id", "event_time"),
) -> DataFrame:
    """Per row, the number of distinct ``column`` values among the same user's
    rows with event time in ``[t - window, t]``, the row itself included.

    Each occurrence of a value stands for it until the value's next
    occurrence, or for ``window`` after it, whichever comes first. These
    intervals never overlap for one value, so the distinct count at ``t`` is
    the number of intervals covering ``t``. The next occurrence is found per
    (user, value, bucket), with the head of the following bucket copied in as
    look-ahead. Rows with a null user, time or value are left out.
    """
    bucket = bucket_micros or 6 * window_micros
    span = window_micros + 1  # closed window: [t - window, t]
    rows = tx.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col(column).isNotNull())
    t = F.unix_micros(F.col("event_time"))
    payload = list(payload)
    if column not in payload:
        payload = payload + [column]
    base = rows.select("user_id", *payload, t.alias("_t"))
    own_bucket = _floor_div(F.col("_t"), bucket)
    copies = F.array(
        F.struct(own_bucket.alias("_b"), F.lit(True).alias("_own")),
        F.when(
            (F.pmod(F.col("_t"), F.lit(bucket)) < F.lit(span)),
            F.struct((own_bucket - F.lit(1)).alias("_b"), F.lit(False).alias("_own")),
        ),
    )
    spread = base.select("*", F.explode(F.filter(copies, lambda x: x.isNotNull())).alias("_c")).select(
        "user_id", *payload, "_t", "_c._b", "_c._own"
    )
    w = Window.partitionBy("user_id", column, "_b").orderBy("_t")
    with_next = spread.withColumn("_next", F.lead("_t").over(w)).where(F.col("_own"))
    end = F.least(F.coalesce(F.col("_next"), F.col("_t") + F.lit(span)), F.col("_t") + F.lit(span))
    return interval_coverage(
        with_next, ["user_id"], at=F.col("_t"), start=F.col("_t"), end=end, bucket_micros=bucket, payload=payload
    )


def with_episode(parts: DataFrame, gap_micros: int) -> DataFrame:
    """Add ``_episode``, the time at which the episode of each part begins.

    ``parts`` holds a user's events gathered by time buckets no longer than
    ``gap``, with ``_first`` and ``_last`` in microseconds. Events in one bucket
    are never further apart than ``gap``, so a bucket belongs to one episode
    whole. Parts per user are bounded by the time span, not by the events: this
    is what makes a window over all of a busy user's parts affordable.
    """
    in_order = Window.partitionBy("user_id").orderBy("_first")
    before = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("_first") - before > gap_micros), F.col("_first"))
    return parts.withColumn("_begins", begins).withColumn("_episode", F.max("_begins").over(in_order)).drop("_begins")


def burst_sessions(tx: DataFrame, gap_micros: int = MINUTE_MICROS, small_amount: float = 5.0, min_payments: int = 2) -> DataFrame:
    """Activity sessions of two or more payments, with their size and spend.

    A user's payments form one session while each follows the one before by at
    most ``gap``. They are summed per user and time bucket first, then the
    buckets are joined into sessions, so even an unbroken session of a very
    busy user is summed in parallel.
    """
    t = F.unix_micros("event_time")
    rows = tx.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    rows = rows.withColumn("_bucket", _floor_div(t, gap_micros))
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    # Every step holds a task's part in memory, so there are as many tasks as the payments need.
    tasks = tx.count() // PAYMENTS_PER_TASK + 1
    # A sum for each place as well, so that no row ever gathers the places of
    # a bucket or a session.
    parts = rows.repartition(tasks, "user_id", "_bucket").groupBy("user_id", "_bucket", "location").agg(
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(amount < small_amount, F.lit(1))).alias("_small"),
        F.sum(amount).alias("_sum"),
    )
    sessions = with_episode(parts.repartition(tasks, "user_id"), gap_micros).groupBy("user_id", "_episode").agg(
        F.max("_last").alias("_end"),
        F.sum("_n").alias("payments"),
        F.count_distinct("location").alias("locations"),
        F.sum("_small").alias("small_payments"),
        F.sum("_sum").alias("total_amount"),
    )
    return sessions.where(F.col("payments") >= F.lit(min_payments)).select(
        "user_id",
        F.timestamp_micros("_episode").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "payments",
        "locations",
        "small_payments",
        "total_amount",
    )


def card_testing_cashouts(tx: DataFrame, window_micros: int = 60 * MINUTE_MICROS, small_amount: float = 5.0,
                          large_amount: float = 1000.0, above: int = 3) -> DataFrame:
    """Large payments after more than ``above`` tiny ones by the same user within the window before.

    A tiny payment counts if it is earlier, by at most ``window``. Its number
    comes from the bucketed sweep. The first of them is the earliest tiny
    payment since the window's start: a running minimum backwards in time,
    for which each bucket also holds the head of the next one.
    """
    bucket = 6 * window_micros
    t = F.unix_micros("event_time")
    tiny = (F.col("amount") > 0) & (F.col("amount") < small_amount)
    large = F.col("amount") > large_amount
    rows = tx.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (tiny | large))
    payload = ["transaction_id", "event_time", "amount", "currency", "location"]
    counted = interval_coverage(
        rows, ["user_id"], at=F.when(large, t), start=F.when(tiny, t + 1), end=F.when(tiny, t + window_micros + 1),
        bucket_micros=bucket, payload=payload,
    ).where(F.col("coverage") > above)

    since = t - window_micros
    hits = counted.select("user_id", _floor_div(since, bucket).alias("_b"), since.alias("_t"), F.struct(*payload, "coverage").alias("_hit"))
    own = _floor_div(t, bucket)
    copies = F.array_compact(F.array(own, F.when(F.pmod(t, F.lit(bucket)) < window_micros, own - 1)))
    tests = rows.where(tiny).select("user_id", F.explode(copies).alias("_b"), t.alias("_t"), F.col("event_time").alias("_test"))
    later = Window.partitionBy("user_id", "_b").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = hits.unionByName(tests, allowMissingColumns=True).withColumn("first_test", F.min("_test").over(later))
    return found.where(F.col("_hit").isNotNull()).select(
        "user_id", *[f"_hit.{c}" for c in payload], F.col("_hit.coverage").alias("test_payments"), "first_test"
    )
