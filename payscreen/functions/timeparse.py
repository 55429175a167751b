"""Event-time parsing of the client-written ``timestamp`` text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date, or date-time with a T or a space, seconds, an optional
# fraction of up to six digits and an optional Z or +hh:mm / -hh:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_event_time(text: Column) -> Column:
    """The instant an ISO-8601 text denotes, or null.

    Text without an offset is UTC wall time, a date alone is midnight UTC.
    The offset is made explicit before the cast, so the result does not depend
    on the session time zone. Anything else (epoch seconds, junk, impossible
    dates) gives null instead of failing the query.
    """
    valid = text.rlike(ISO_TIMESTAMP_PATTERN)
    explicit = (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_OFFSET_PATTERN), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(valid, explicit.try_cast("timestamp"))


def with_event_time(tx, source: str = "timestamp", target: str = "event_time"):
    """Add the parsed event time to a DataFrame of payments."""
    return tx.withColumn(target, parse_event_time(F.col(source)))


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _floor_div(micros: Column, step: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _DAY_MICROS).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp, independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, as a long."""
    return F.unix_micros(later) - F.unix_micros(earlier)
