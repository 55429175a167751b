-- One activity line per user and UTC day.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT p.user_id, CAST(p.event_time AS DATE) AS day, count(*) AS payments,
       sum(p.amount) FILTER (WHERE NOT isnan(p.amount)) AS amount_sum,
       max(p.amount) FILTER (WHERE NOT isnan(p.amount)) AS max_amount,
       count(DISTINCT p.location) AS locations, count(DISTINCT c.country) AS countries
FROM payments_t p LEFT JOIN city_countries c ON p.location = c.location
WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL GROUP BY ALL
