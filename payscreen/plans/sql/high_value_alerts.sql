-- Payments above 1000 (NaN sorts above every number), with Spark's text of the amount.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
)
SELECT user_id, transaction_id, amount, currency, "timestamp", location, method, event_time,
       'high_value' AS fraud_type, 'High amount: $' || (CASE WHEN isnan(amount) THEN 'NaN'
       WHEN isinf(amount) THEN CASE WHEN amount > 0 THEN 'Infinity' ELSE '-Infinity' END
       WHEN abs(amount) >= 1e7 THEN (CASE WHEN amount < 0 THEN '-' ELSE '' END)
            || left(rtrim(replace(abs(amount)::VARCHAR, '.', ''), '0'), 1) || '.'
            || coalesce(nullif(substr(rtrim(replace(abs(amount)::VARCHAR, '.', ''), '0'), 2), ''), '0')
            || 'E' || (length(split_part(abs(amount)::VARCHAR, '.', 1)) - 1)::VARCHAR
       ELSE amount::VARCHAR END) AS reason
FROM payments_t WHERE amount > 1000 OR isnan(amount)
