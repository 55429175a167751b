-- Payments above 1000 after more than three of under 5 by the same user in the hour before.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT p.user_id, p.transaction_id, p.event_time, p.amount, p.currency, p.location, p.test_payments, p.first_test FROM (
  SELECT *, count(*) FILTER (amount > 0 AND amount < 5) OVER hour_before AS test_payments,
         min(event_time) FILTER (amount > 0 AND amount < 5) OVER hour_before AS first_test
  FROM payments_t WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW hour_before AS (PARTITION BY user_id ORDER BY event_time
                         RANGE BETWEEN INTERVAL '1 hour' PRECEDING AND INTERVAL '1 microsecond' PRECEDING)) p
WHERE p.amount > 1000 AND p.test_payments > 3
