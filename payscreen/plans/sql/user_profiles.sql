-- One profile per user of the history.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
), r AS (SELECT * FROM payments_t WHERE user_id IS NOT NULL),
place AS (SELECT user_id, location, count(*) AS n FROM r WHERE location IS NOT NULL GROUP BY ALL),
home AS (SELECT user_id, arg_min(location, (-n, location)) AS home_location FROM place GROUP BY user_id),
base AS (SELECT user_id, count(*) AS payments, min(event_time) AS first_seen, max(event_time) AS last_seen,
                count(DISTINCT location) AS locations,
                coalesce(list_sort(list_distinct(list(currency) FILTER (WHERE currency IS NOT NULL))), []) AS currencies
         FROM r GROUP BY user_id)
SELECT b.user_id, b.payments, b.first_seen, b.last_seen, b.locations, h.home_location, c.country AS home_country, b.currencies
FROM base b LEFT JOIN home h ON b.user_id = h.user_id LEFT JOIN city_countries c ON h.home_location = c.location
