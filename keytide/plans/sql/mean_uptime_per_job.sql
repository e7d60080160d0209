-- Mean and longest attempt uptime and failures per hour of uptime, per job.
WITH a AS (
  SELECT job_id, (epoch_us(ended_ts) - epoch_us(started_ts)) / 1e6 AS up,
         upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) = 'FAILED' AS failed
  FROM job_attempts WHERE ended_ts IS NOT NULL
)
SELECT job_id, count(*) AS measured, avg(up) AS mean_uptime_s, max(up) AS max_uptime_s,
       CASE WHEN SUM(up) <> 0 THEN count(*) FILTER (WHERE failed) / (SUM(up) / 3600.0) END AS failures_per_hour
FROM a GROUP BY job_id
