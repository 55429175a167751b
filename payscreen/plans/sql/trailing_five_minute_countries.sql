-- Payments whose user paid in another country within the previous five minutes.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
), r AS (
  SELECT p.user_id, p.transaction_id, p.event_time, p.location, c.country
  FROM payments_t p JOIN city_countries c ON p.location = c.location
  WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL),
w AS (
  SELECT user_id, transaction_id, event_time, location, country,
         list(country) OVER (PARTITION BY user_id ORDER BY event_time
                             RANGE BETWEEN INTERVAL '5 minutes' PRECEDING AND CURRENT ROW) AS seen
  FROM r)
SELECT user_id, transaction_id, event_time, location, country, CAST(len(list_distinct(seen)) AS BIGINT) AS country_count
FROM w WHERE len(list_distinct(seen)) >= 2
