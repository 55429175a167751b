-- User five-minute windows whose locations map to two or more countries.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT user_id, window_start, country_count, 'country_anomaly' AS fraud_type,
       'Multiple countries: ' || country_count::VARCHAR || ' in 5 minutes' AS reason
FROM (SELECT p.user_id, time_bucket(INTERVAL '5 minutes', p.event_time, TIMESTAMP '1970-01-01') AS window_start,
         count(DISTINCT p.location) AS location_count, count(DISTINCT c.country) AS country_count
  FROM payments_t p LEFT JOIN city_countries c ON p.location = c.location
  WHERE p.event_time IS NOT NULL GROUP BY ALL) g WHERE country_count > 1
