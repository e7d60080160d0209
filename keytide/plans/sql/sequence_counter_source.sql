-- Counter records per job: values 1..10000 every 100 ms from 2026-03-01 UTC.
SELECT job_id, 'key' AS event_key, CAST(1 + n AS INTEGER) AS value,
       make_timestamp((1772323200000 + n * 100) * 1000) AS ts
FROM job_configs, range(10000) t(n)
