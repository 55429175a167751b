-- Per user, sessions split by gaps over 60 seconds, two or more payments each.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
), r AS (SELECT user_id, event_time, location, amount FROM payments_t WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL '60 seconds'
                     THEN 1 ELSE 0 END AS is_start FROM r),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS payments,
       count(DISTINCT location) AS locations,
       count(*) FILTER (WHERE amount < 5 AND NOT isnan(amount)) AS small_payments,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS total_amount
FROM s GROUP BY user_id, sid HAVING count(*) >= 2
