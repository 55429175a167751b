-- Alert counts of each rule at neighbouring thresholds.
WITH payments_t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
    THEN timezone('UTC', try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                                    WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM payments
), hf AS (SELECT user_id, time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') AS window_start, count(*) AS "count"
  FROM payments_t WHERE event_time IS NOT NULL GROUP BY ALL), loc AS (SELECT p.user_id, time_bucket(INTERVAL '5 minutes', p.event_time, TIMESTAMP '1970-01-01') AS window_start,
         count(DISTINCT p.location) AS location_count, count(DISTINCT c.country) AS country_count
  FROM payments_t p LEFT JOIN city_countries c ON p.location = c.location
  WHERE p.event_time IS NOT NULL GROUP BY ALL),
t(rule, threshold, is_default) AS (VALUES
  ('high_value', 500, false), ('high_value', 1000, true), ('high_value', 2000, false), ('high_value', 5000, false),
  ('high_frequency', 2, false), ('high_frequency', 3, true), ('high_frequency', 4, false), ('high_frequency', 5, false), ('high_frequency', 6, false),
  ('location_anomaly', 1, false), ('location_anomaly', 2, true), ('location_anomaly', 3, false), ('location_anomaly', 4, false),
  ('country_anomaly', 1, true), ('country_anomaly', 2, false), ('country_anomaly', 3, false))
SELECT rule, CAST(threshold AS DOUBLE) AS threshold,
       CASE rule
         WHEN 'high_value' THEN (SELECT count(*) FROM payments WHERE amount > t.threshold OR isnan(amount))
         WHEN 'high_frequency' THEN (SELECT count(*) FROM hf WHERE "count" > t.threshold)
         WHEN 'location_anomaly' THEN (SELECT count(*) FROM loc WHERE location_count > t.threshold)
         ELSE (SELECT count(*) FROM loc WHERE country_count > t.threshold) END AS alerts,
       is_default AS default_threshold
FROM t
