-- Hourly cumulative spend per user reset at UTC midnight, quiet hours included.
WITH r AS (
  SELECT user_id, CAST(ts AS TIMESTAMP) AS ts,
         COALESCE(CAST(ROUND(value * 100) AS BIGINT), 0) AS cents
  FROM events WHERE ts IS NOT NULL
), d AS (
  SELECT user_id, date_trunc('day', ts) AS day_start, min(date_trunc('hour', ts)) AS first_hour
  FROM r GROUP BY 1, 2
), t AS (
  SELECT user_id, day_start, unnest(generate_series(first_hour + INTERVAL 1 HOUR,
                                                    day_start + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS tick_end
  FROM d
)
SELECT t.user_id, t.tick_end,
       CAST((SELECT COALESCE(SUM(r.cents), 0) FROM r
             WHERE r.user_id IS NOT DISTINCT FROM t.user_id
               AND r.ts >= t.day_start AND r.ts < t.tick_end) AS BIGINT) AS total_cents
FROM t
