-- Delivery counts per job and arrival day.
WITH r AS (SELECT *, CAST(arrival_ts AS DATE) AS day FROM counter_events)
SELECT job_id, day, count(*) AS rows, count(DISTINCT event_seq) AS records,
       count(*) FILTER (WHERE attempt > 1) AS replayed_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.job_id = r.job_id AND r2.day = r.day)) AS duplicate_rows,
       count(DISTINCT event_seq) FILTER (WHERE attempt = 1 AND epoch_us(arrival_ts) - event_ms * 1000 >= 5000000) AS late_records
FROM r GROUP BY job_id, day
