"""Spark schemas of the payment and alert records."""

from pyspark.sql import types as T

# The seven fields of a payment message, in wire order.
TRANSACTION_FIELDS = (
    "user_id",
    "transaction_id",
    "amount",
    "currency",
    "timestamp",
    "location",
    "method",
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)

# Columns of a landed topic message (one Kafka record).
ENVELOPE_COLUMNS = ("kafka_partition", "kafka_offset", "broker_time", "topic", "msg_key", "value")

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Columns of a high-value alert: the transaction, its event time, type and reason.
HIGH_VALUE_COLUMNS = TRANSACTION_FIELDS + ("event_time", "fraud_type", "reason")

# The common column set of all alert types, in order.
COMBINED_ALERT_COLUMNS = HIGH_VALUE_COLUMNS + (
    "window_start",
    "count",
    "location_count",
    "country_count",
    "alert_time",
)

COMBINED_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("count", T.LongType()),
        T.StructField("location_count", T.LongType()),
        T.StructField("country_count", T.LongType()),
        T.StructField("alert_time", T.TimestampType()),
    ]
)

# Wire schema of an alert message: every combined column but alert_time, with
# the two timestamps carried as ISO-8601 text.
ALERT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("location_count", T.LongType()),
        T.StructField("country_count", T.LongType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("country", T.StringType())]
)

# Alert type names, as published.
HIGH_VALUE = "high_value"
HIGH_FREQUENCY = "high_frequency"
LOCATION_ANOMALY = "location_anomaly"
COUNTRY_ANOMALY = "country_anomaly"
ALERT_TYPES = (HIGH_VALUE, HIGH_FREQUENCY, LOCATION_ANOMALY, COUNTRY_ANOMALY)
