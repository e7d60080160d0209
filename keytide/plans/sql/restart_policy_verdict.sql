-- Where each run's restart policy gives up, and attempts recorded after it.
WITH a AS (
  SELECT a.*, j.restart_policy, j.max_restarts, j.rate_max_failures, j.rate_interval_ms,
         upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) = 'FAILED' AS failed
  FROM job_attempts a LEFT JOIN job_configs j USING (job_id)
), f AS (
  SELECT *, epoch_us(COALESCE(ended_ts, started_ts)) AS t,
         row_number() OVER (PARTITION BY run_id ORDER BY attempt_no) AS n
  FROM a WHERE failed
), stop AS (
  SELECT run_id, min(attempt_no) AS gave_up_at FROM f
  WHERE (restart_policy IN ('none', 'fixed_delay') AND n = max_restarts + 1)
     OR (restart_policy = 'failure_rate' AND
         (SELECT count(*) FROM f f2 WHERE f2.run_id = f.run_id AND f2.t BETWEEN f.t - f.rate_interval_ms * 1000 AND f.t)
           > rate_max_failures)
  GROUP BY run_id
)
SELECT a.run_id, first(a.job_id) AS job_id, count(*) FILTER (WHERE COALESCE(failed, false)) AS failures,
       CAST(max(stop.gave_up_at) AS INTEGER) AS gave_up_at,
       count(*) FILTER (WHERE a.attempt_no > stop.gave_up_at) AS extra_attempts
FROM a LEFT JOIN stop USING (run_id) GROUP BY a.run_id
