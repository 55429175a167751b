-- Alerts and distinct users per UTC day of the alerted moment and alert type.
WITH raw_alerts AS (
  SELECT kafka_partition, kafka_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, try(decode(value)) AS s FROM alert_messages
),
alert_objects AS (
  SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS j FROM raw_alerts
),
alert_fields AS (
  SELECT kafka_partition, kafka_offset, broker_time,
    CASE json_type(j, '$.user_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.user_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.user_id')::VARCHAR END AS user_id, CASE json_type(j, '$.transaction_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.transaction_id')::VARCHAR END AS transaction_id,
    CASE json_type(j, '$.amount')
      WHEN 'DOUBLE' THEN json_extract(j, '$.amount')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(j, '$.amount')::DOUBLE
      WHEN 'UBIGINT' THEN json_extract(j, '$.amount')::DOUBLE
      WHEN 'VARCHAR' THEN CASE json_extract_string(j, '$.amount') WHEN 'NaN' THEN 'NaN'::DOUBLE
                              WHEN 'Infinity' THEN 'Infinity'::DOUBLE WHEN '-Infinity' THEN '-Infinity'::DOUBLE END
    END AS amount,
    CASE json_type(j, '$.currency') WHEN 'VARCHAR' THEN json_extract_string(j, '$.currency') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.currency')::VARCHAR END AS currency, CASE json_type(j, '$.timestamp') WHEN 'VARCHAR' THEN json_extract_string(j, '$.timestamp') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.timestamp')::VARCHAR END AS timestamp, CASE json_type(j, '$.location') WHEN 'VARCHAR' THEN json_extract_string(j, '$.location') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.location')::VARCHAR END AS location, CASE json_type(j, '$.method') WHEN 'VARCHAR' THEN json_extract_string(j, '$.method') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.method')::VARCHAR END AS method, CASE json_type(j, '$.event_time') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_time') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_time')::VARCHAR END AS event_time, CASE json_type(j, '$.fraud_type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.fraud_type') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.fraud_type')::VARCHAR END AS fraud_type, CASE json_type(j, '$.reason') WHEN 'VARCHAR' THEN json_extract_string(j, '$.reason') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.reason')::VARCHAR END AS reason,
    CASE json_type(j, '$.window_start') WHEN 'VARCHAR' THEN json_extract_string(j, '$.window_start') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.window_start')::VARCHAR END AS window_start, CASE WHEN json_type(j, '$.count') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.count')::BIGINT END AS "count", CASE WHEN json_type(j, '$.location_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.location_count')::BIGINT END AS "location_count", CASE WHEN json_type(j, '$.country_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.country_count')::BIGINT END AS "country_count"
  FROM alert_objects
),
decoded_alerts AS (
  SELECT kafka_partition, kafka_offset, broker_time, user_id, transaction_id, amount, currency, "timestamp", location, method,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN length(event_time) = 10 THEN event_time || 'T00:00:00Z'
                                      WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN event_time
                                      ELSE event_time || 'Z' END AS TIMESTAMPTZ)) END AS event_time, fraud_type, reason, CASE WHEN regexp_full_match(window_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
      THEN timezone('UTC', try_cast(CASE WHEN length(window_start) = 10 THEN window_start || 'T00:00:00Z'
                                      WHEN regexp_matches(window_start, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN window_start
                                      ELSE window_start || 'Z' END AS TIMESTAMPTZ)) END AS window_start, "count", location_count, country_count
  FROM alert_fields
),
alerts AS (
  SELECT *, CASE fraud_type WHEN 'high_value' THEN event_time
                            WHEN 'high_frequency' THEN window_start + INTERVAL '1 minute'
                            WHEN 'location_anomaly' THEN window_start + INTERVAL '5 minutes'
                            WHEN 'country_anomaly' THEN window_start + INTERVAL '5 minutes' END AS alert_time
  FROM decoded_alerts
)
SELECT CAST(alert_time AS DATE) AS alert_date, fraud_type, count(*) AS alerts, count(DISTINCT user_id) AS users
FROM alerts WHERE fraud_type IS NOT NULL AND alert_time IS NOT NULL GROUP BY ALL
