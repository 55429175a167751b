-- Offsets landed, repeated and missing per topic partition.
WITH landed AS (
  SELECT topic, kafka_partition, kafka_offset FROM payment_events
  UNION ALL SELECT topic, kafka_partition, kafka_offset FROM alert_messages
), steps AS (
  SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS step FROM landed
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) AS messages, count(*) - count(DISTINCT kafka_offset) AS copies,
       CAST(coalesce(sum(step - 1) FILTER (step > 1), 0) AS BIGINT) AS missing, count(*) FILTER (step > 1) AS gaps
FROM steps GROUP BY topic, kafka_partition
