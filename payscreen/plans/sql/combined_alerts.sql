-- The four rules' alerts over the payment history in one column set.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT user_id, transaction_id, amount, currency, "timestamp", location, method, event_time, fraud_type, reason,
       NULL::TIMESTAMP AS window_start, NULL::BIGINT AS "count", NULL::BIGINT AS location_count, NULL::BIGINT AS country_count,
       event_time AS alert_time
FROM (SELECT user_id, transaction_id, amount, currency, "timestamp", location, method, event_time,
       'high_value' AS fraud_type, 'High amount: $' || (CASE WHEN isnan(amount) THEN 'NaN'
       WHEN isinf(amount) THEN CASE WHEN amount > 0 THEN 'Infinity' ELSE '-Infinity' END
       WHEN abs(amount) >= 1e7 THEN (CASE WHEN amount < 0 THEN '-' ELSE '' END)
            || left(rtrim(replace(abs(amount)::VARCHAR, '.', ''), '0'), 1) || '.'
            || coalesce(nullif(substr(rtrim(replace(abs(amount)::VARCHAR, '.', ''), '0'), 2), ''), '0')
            || 'E' || (length(split_part(abs(amount)::VARCHAR, '.', 1)) - 1)::VARCHAR
       ELSE amount::VARCHAR END) AS reason
FROM payments_t WHERE amount > 1000 OR isnan(amount)) hv
UNION ALL
SELECT user_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'high_frequency',
       'Multiple transactions: ' || "count"::VARCHAR || ' in 1 minute', window_start, "count", NULL, NULL,
       window_start + INTERVAL '1 minute'
FROM (SELECT user_id, time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') AS window_start, count(*) AS "count"
  FROM payments_t WHERE event_time IS NOT NULL GROUP BY ALL) hf WHERE "count" > 3
UNION ALL
SELECT user_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'location_anomaly',
       'Multiple locations: ' || location_count::VARCHAR || ' in 5 minutes', window_start, NULL, location_count, NULL,
       window_start + INTERVAL '5 minutes'
FROM (SELECT p.user_id, time_bucket(INTERVAL '5 minutes', p.event_time, TIMESTAMP '1970-01-01') AS window_start,
         count(DISTINCT p.location) AS location_count, count(DISTINCT c.country) AS country_count
  FROM payments_t p LEFT JOIN city_countries c ON p.location = c.location
  WHERE p.event_time IS NOT NULL GROUP BY ALL) la WHERE location_count > 2
UNION ALL
SELECT user_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'country_anomaly',
       'Multiple countries: ' || country_count::VARCHAR || ' in 5 minutes', window_start, NULL, NULL, country_count,
       window_start + INTERVAL '5 minutes'
FROM (SELECT p.user_id, time_bucket(INTERVAL '5 minutes', p.event_time, TIMESTAMP '1970-01-01') AS window_start,
         count(DISTINCT p.location) AS location_count, count(DISTINCT c.country) AS country_count
  FROM payments_t p LEFT JOIN city_countries c ON p.location = c.location
  WHERE p.event_time IS NOT NULL GROUP BY ALL) ca WHERE country_count > 1
