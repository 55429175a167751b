-- Share of payments above 1000 per currency and method.
SELECT currency, method, count(*) AS payments,
       count(*) FILTER (WHERE amount > 1000 OR isnan(amount)) AS high_value,
       (count(*) FILTER (WHERE amount > 1000 OR isnan(amount))) / count(*) AS share
FROM payments GROUP BY ALL
