-- One-hour event-time timers per user and the spend at or before each.
WITH r AS (
  SELECT user_id, CAST(ts AS TIMESTAMP) AS ts,
         COALESCE(CAST(ROUND(value * 100) AS BIGINT), 0) AS cents
  FROM events WHERE ts IS NOT NULL
), f AS (SELECT DISTINCT user_id, ts + INTERVAL 1 HOUR AS fire_ts FROM r)
SELECT f.user_id, f.fire_ts,
       CAST((SELECT SUM(r.cents) FROM r
             WHERE r.user_id IS NOT DISTINCT FROM f.user_id AND r.ts <= f.fire_ts) AS BIGINT) AS total_cents
FROM f
