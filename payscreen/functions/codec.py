"""JSON message decoding and encoding, as column expressions.

Messages arrive as bytes. They are read as UTF-8 with invalid sequences
replaced by U+FFFD, then parsed against a fixed schema in permissive mode, so
a bad payload gives nulls instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscreen.functions.timeparse import parse_event_time
from payscreen.schemas import (
    ALERT_MESSAGE_SCHEMA,
    COMBINED_ALERT_COLUMNS,
    HIGH_FREQUENCY,
    HIGH_VALUE,
    TRANSACTION_FIELDS,
    TRANSACTION_SCHEMA,
)


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


#: A key that ends the array each message is read in.
_END = "_end_of_message"


def _quoted_numbers(text: Column, schema: T.StructType) -> Column:
    """Put number literals of string fields in quotes, so that ``1.10`` stays ``1.10``.

    Quotes within JSON strings are escaped, so only keys match. What isn't a
    valid number, such as ``01``, stays as it is and fails to parse.
    """
    fields = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    names, ends = "|".join(fields), "".join(sorted({name[-1] for name in fields}))
    # Few messages have such a number; this look for the end of a key before one is cheaper.
    candidate = text.rlike(rf'[{ends}]"\s*:\s*[-0-9]')
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    quoted = F.regexp_replace(text, rf'"({names})"(\s*:\s*)({number})(?=\s*[,}}])', '"$1"$2"$3"')
    return F.when(candidate, quoted).otherwise(text)


def _parse_once(raw: DataFrame, keep: tuple[str, ...], schema: T.StructType, text: Column) -> DataFrame:
    """Parse ``text`` once per row into top-level columns, with ``is_object``.

    The text is read as the first of two elements of an array, the second being
    a marker. Text after the object, a closing bracket, a second object, an array
    or a bare value then leave the marker out of its place, and the row is null
    throughout. The array passes through a generator: a plain projection would
    be rewritten by the optimizer into one parse per field read.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())])
    elements = F.from_json(
        F.concat(F.lit("["), _quoted_numbers(text, schema), F.lit(f',{{"{_END}":true}}]')),
        T.ArrayType(marked),
        {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"},
    )
    parsed = raw.select(*keep, F.explode(F.array(elements)).alias("_elements"))
    whole = (F.size("_elements") == 2) & F.get("_elements", F.lit(1))[_END]
    only = F.when(whole, F.get("_elements", F.lit(0)))
    fields = [F.col("_only")[name].alias(name) for name in schema.fieldNames()]
    return parsed.select(*keep, only.alias("_only")).select(*keep, *fields, F.col("_only").isNotNull().alias("is_object"))


def decode_transactions(raw: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset", "broker_time")) -> DataFrame:
    """Typed payments from raw transaction messages, one row per message.

    ``raw`` has a binary ``value`` column (a topic message). The result holds
    the ``keep`` columns, the seven payment fields and ``event_time``. Keys
    match case-sensitively, unknown keys are ignored, a JSON number in a
    string field keeps its literal text, and anything that is not a JSON
    object gives nulls instead of failing the query.
    """
    flat = _parse_once(raw, keep, TRANSACTION_SCHEMA, message_text(F.col("value")))
    return flat.select(*keep, *TRANSACTION_FIELDS).withColumn("event_time", parse_event_time(F.col("timestamp")))


def decode_transactions_checked(raw: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """As :func:`decode_transactions`, plus ``is_object``: the payload is a JSON object."""
    flat = _parse_once(raw, keep, TRANSACTION_SCHEMA, message_text(F.col("value")))
    return flat.select(*keep, *TRANSACTION_FIELDS, "is_object").withColumn(
        "event_time", parse_event_time(F.col("timestamp"))
    )


def window_length_micros(fraud_type: Column) -> Column:
    """Window length of a windowed alert type, in microseconds; null for others."""
    return (
        F.when(fraud_type == F.lit(HIGH_FREQUENCY), F.lit(60_000_000))
        .when(fraud_type.isin("location_anomaly", "country_anomaly"), F.lit(300_000_000))
    )


def alert_time(fraud_type: Column, event_time: Column, window_start: Column) -> Column:
    """The alerted moment: event time for high value, the window end otherwise."""
    return F.when(fraud_type == F.lit(HIGH_VALUE), event_time).otherwise(
        F.timestamp_micros(F.unix_micros(window_start) + window_length_micros(fraud_type))
    )


def decode_alerts(raw: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset", "broker_time")) -> DataFrame:
    """Combined alert columns from raw alert messages, one row per message.

    Malformed payloads give all fields null; ``alert_time`` is derived from
    the type: event time for high value, the window end for windowed alerts.
    """
    flat = _parse_once(raw, keep, ALERT_MESSAGE_SCHEMA, message_text(F.col("value")))
    cols = [F.col(c) for c in keep]
    for name in COMBINED_ALERT_COLUMNS:
        if name in ("event_time", "window_start"):
            cols.append(parse_event_time(F.col(name)).alias(name))
        elif name != "alert_time":
            cols.append(F.col(name))
    out = flat.select(*cols)
    return out.withColumn(
        "alert_time", alert_time(F.col("fraud_type"), F.col("event_time"), F.col("window_start"))
    )


def iso_millis(ts: Column) -> Column:
    """UTC text of a timestamp cut to milliseconds, such as 2026-03-04T10:12:33.123Z."""
    millis = F.timestamp_millis(F.unix_millis(ts))
    return F.date_format(F.to_utc_timestamp(millis, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Keyless JSON messages for the alert topic, one per alert.

    Keys are the alert's non-null columns in column order, ``alert_time``
    excluded; timestamps are UTC text to the millisecond.
    """
    fields = []
    for name in COMBINED_ALERT_COLUMNS:
        if name == "alert_time" or name not in alerts.columns:
            continue
        if name in ("event_time", "window_start"):
            fields.append(iso_millis(F.col(name)).alias(name))
        else:
            fields.append(F.col(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return alerts.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def encode_transactions(tx: DataFrame) -> DataFrame:
    """Keyless wire-format JSON messages of payments, seven fields in order."""
    value = F.to_json(F.struct(*[F.col(f) for f in TRANSACTION_FIELDS]), {"ignoreNullFields": "true"})
    return tx.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))
