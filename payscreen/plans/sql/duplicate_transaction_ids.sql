-- Transaction ids on two or more rows: rows, distinct versions, distinct users.
WITH v AS (
  SELECT transaction_id, user_id, amount, currency, "timestamp", location, method, count(*) AS n
  FROM payments WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, sum(n)::BIGINT AS rows, count(*) AS distinct_versions, count(DISTINCT user_id) AS distinct_users
FROM v GROUP BY transaction_id HAVING sum(n) >= 2
