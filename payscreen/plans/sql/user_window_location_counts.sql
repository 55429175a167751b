-- Exact distinct locations per user and epoch-aligned five-minute window.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT user_id, time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') + INTERVAL '5 minutes' AS window_end,
       count(DISTINCT location) AS location_count
FROM payments_t WHERE event_time IS NOT NULL GROUP BY ALL
