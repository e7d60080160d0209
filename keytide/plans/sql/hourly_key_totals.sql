-- Tumbling UTC-hour event-time totals per key.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_key, make_timestamp((event_ms - event_ms % 3600000 + CASE WHEN event_ms % 3600000 < 0 THEN -3600000 ELSE 0 END) * 1000) AS window_start,
       make_timestamp((event_ms - event_ms % 3600000 + CASE WHEN event_ms % 3600000 < 0 THEN -3600000 ELSE 0 END + 3600000) * 1000) AS window_end,
       count(*) AS records, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total
FROM d WHERE event_ms IS NOT NULL
GROUP BY 1, 2, 3
