-- Records whose event time is at or after the key's retirement.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT d.event_seq, d.event_key, d.event_ms, p.retired_ts, d.amount
FROM d JOIN key_profiles p ON p.event_key = d.event_key
WHERE p.retired_ts IS NOT NULL AND d.event_ms IS NOT NULL AND make_timestamptz(d.event_ms * 1000) >= p.retired_ts
