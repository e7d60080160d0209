-- Attempts, first start, last end, downtime between attempts per run.
WITH a AS (
  SELECT *, lag(ended_ts) OVER (PARTITION BY run_id ORDER BY attempt_no) AS prev_end FROM job_attempts
)
SELECT run_id, first(job_id) AS job_id, count(*) AS attempts, min(started_ts) AS first_start,
       (list(ended_ts ORDER BY attempt_no DESC))[1] AS last_end,
       CAST(COALESCE(SUM(CASE WHEN (epoch_us(started_ts) - epoch_us(prev_end)) // 1000 > 0
                              THEN (epoch_us(started_ts) - epoch_us(prev_end)) // 1000 END), 0) AS BIGINT) AS downtime_ms,
       arg_max(ended_ts IS NULL, attempt_no) AS running
FROM a GROUP BY run_id
