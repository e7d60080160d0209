WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), r AS (
  SELECT d.event_seq, d.job_id, d.event_key, d.amount, d.arrival_ts, c.restart_policy, c.max_restarts, c.rate_max_failures, c.rate_interval_ms,
         CASE WHEN d.amount % c.bad_modulus = 0 THEN 1 ELSE 0 END AS bad
  FROM d LEFT JOIN job_configs c USING (job_id)
), n AS (
  SELECT *, row_number() OVER w AS place, SUM(bad) OVER w AS failures
  FROM r WINDOW w AS (PARTITION BY job_id ORDER BY arrival_ts, event_seq ROWS UNBOUNDED PRECEDING)
), f AS (
  SELECT a.job_id, a.place, a.failures, a.restart_policy, a.max_restarts, a.rate_max_failures,
         count(*) AS recent
  FROM n a JOIN n b ON a.job_id = b.job_id AND b.bad = 1 AND b.place <= a.place
       AND epoch_us(b.arrival_ts) >= epoch_us(a.arrival_ts) - COALESCE(a.rate_interval_ms, 0) * 1000
  WHERE a.bad = 1 GROUP BY ALL
), stop AS (
  SELECT job_id, min(place) AS place FROM f
  WHERE restart_policy = 'none' OR (restart_policy = 'fixed_delay' AND failures > max_restarts)
     OR (restart_policy = 'failure_rate' AND recent > rate_max_failures)
  GROUP BY job_id
)
SELECT n.event_seq, n.job_id, n.event_key, n.amount, CAST(1 + n.failures AS BIGINT) AS attempt
FROM n LEFT JOIN stop s USING (job_id)
WHERE n.bad = 0 AND (s.place IS NULL OR n.place < s.place)
