-- Attempts, failures and bad-data failures per job and start day.
SELECT a.job_id, j.job_name, CAST(a.started_ts AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE upper(trim(a.outcome)) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(trim(a.outcome)) = 'FAILED' AND strpos(a.error_text, 'Bad data [') > 0) AS bad_data_failures,
       count(DISTINCT a.run_id) AS runs
FROM job_attempts a LEFT JOIN job_configs j USING (job_id)
GROUP BY ALL
