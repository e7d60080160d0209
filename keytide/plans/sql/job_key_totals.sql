-- Totals per job and key over first deliveries.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT job_id, event_key, count(*) AS records, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total,
       count(*) - count(amount) AS null_amounts, min(amount) AS min_amount, max(amount) AS max_amount
FROM d GROUP BY job_id, event_key
