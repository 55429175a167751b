-- Payments worth more than 1000 US dollars at the latest rate published by their day.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
), rated AS (
  SELECT p.*, (SELECT max_by(usd_rate, rate_date) FROM fx_rates f
               WHERE f.currency = upper(p.currency) AND f.rate_date <= CAST(p.event_time AS DATE)) AS usd_rate
  FROM payments_t p
), usd AS (SELECT *, amount * coalesce(usd_rate, 1) AS amount_usd FROM rated)
SELECT user_id, transaction_id, amount, currency, "timestamp", location, method, event_time, usd_rate, amount_usd,
       'high_value' AS fraud_type,
       'High amount: $' || (CASE WHEN isnan(amount_usd) THEN 'NaN'
       WHEN isinf(amount_usd) THEN CASE WHEN amount_usd > 0 THEN 'Infinity' ELSE '-Infinity' END
       WHEN abs(amount_usd) >= 1e7 THEN (CASE WHEN amount_usd < 0 THEN '-' ELSE '' END)
            || left(rtrim(replace(abs(amount_usd)::VARCHAR, '.', ''), '0'), 1) || '.'
            || coalesce(nullif(substr(rtrim(replace(abs(amount_usd)::VARCHAR, '.', ''), '0'), 2), ''), '0')
            || 'E' || (length(split_part(abs(amount_usd)::VARCHAR, '.', 1)) - 1)::VARCHAR
       ELSE amount_usd::VARCHAR END) AS reason
FROM usd WHERE amount_usd > 1000
