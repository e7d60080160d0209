-- Records per job and normalized status with their share of the job.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), n AS (
  SELECT job_id, CASE WHEN length(lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))) > 64 THEN 'junk'
                      ELSE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) END AS status_norm
  FROM d
)
SELECT job_id, status_norm, count(*) AS records,
       count(*) / SUM(count(*)) OVER (PARTITION BY job_id) AS share
FROM n GROUP BY job_id, status_norm
