-- Payments ending four or more of the user's payments within a trailing minute.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
), r AS (SELECT user_id, transaction_id, event_time FROM payments_t WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, transaction_id, event_time, burst_count FROM (
  SELECT user_id, transaction_id, event_time,
         count(*) OVER (PARTITION BY user_id ORDER BY event_time
                        RANGE BETWEEN INTERVAL '59.999999 seconds' PRECEDING AND CURRENT ROW) AS burst_count
  FROM r) x WHERE burst_count > 3
