-- Cumulative totals per job and key with each job's tick and period.
WITH d0 AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), d AS (
  SELECT d0.*, j.tick_ms, j.period_ms FROM d0 JOIN job_configs j USING (job_id) WHERE event_ms IS NOT NULL
), p AS (
  SELECT job_id, event_key, tick_ms, period_ms,
         event_ms - ((event_ms % period_ms) + period_ms) % period_ms AS pstart,
         COALESCE(amount, 0) AS amt, event_ms
  FROM d
), g AS (
  SELECT job_id, event_key, tick_ms, period_ms, pstart, min((event_ms - pstart) // tick_ms) AS first_idx
  FROM p GROUP BY ALL
), t AS (
  SELECT job_id, event_key, pstart, tick_ms, unnest(range(first_idx, period_ms // tick_ms)) AS i FROM g
)
SELECT t.job_id, t.event_key, t.pstart + (t.i + 1) * t.tick_ms AS tick_end_ms,
       CAST(COALESCE((SELECT SUM(p.amt) FROM p WHERE p.job_id = t.job_id
              AND p.event_key IS NOT DISTINCT FROM t.event_key AND p.pstart = t.pstart
              AND p.event_ms < t.pstart + (t.i + 1) * t.tick_ms), 0) AS BIGINT) AS total
FROM t
