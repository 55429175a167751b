-- Payments, users and spend per UTC day and country.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT CAST(p.event_time AS DATE) AS day, c.country, count(*) AS payments, count(DISTINCT p.user_id) AS users,
       sum(p.amount) FILTER (WHERE NOT isnan(p.amount)) AS amount_sum
FROM payments_t p LEFT JOIN city_countries c ON p.location = c.location
WHERE p.event_time IS NOT NULL GROUP BY ALL
