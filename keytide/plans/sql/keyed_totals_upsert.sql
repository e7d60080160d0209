-- Final per-key totals over first deliveries.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_key, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total, count(*) AS records, max(arrival_ts) AS last_arrival_ts
FROM d GROUP BY event_key
