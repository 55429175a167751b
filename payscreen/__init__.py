"""Payment screening on Spark.

One set of DataFrame operators screens payment transactions for fraud signals
on both stored tables and live Structured Streaming sources: decoding of JSON
payment and alert messages, the four screening rules (high value, high
frequency, location anomaly, country anomaly), alert delivery to Parquet,
message topics and the console, the recent-alert feed, and the analyst reports
built on the same data.

Importing the package starts nothing; every entry point takes a SparkSession
or DataFrame from the caller.
"""

__all__ = ["schemas", "session"]
