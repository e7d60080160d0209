-- Lateness behind a watermark five seconds before arrival, per record.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_seq, event_key, make_timestamp(event_ms * 1000) AS event_ts,
       arrival_ts - INTERVAL 5 SECOND AS watermark_ts,
       make_timestamp(event_ms * 1000) <= CAST(arrival_ts - INTERVAL 5 SECOND AS TIMESTAMP) AS is_late
FROM d
