-- Timers five seconds after each timely record that lie after the final watermark.
WITH d AS (
  SELECT * FROM counter_events QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT DISTINCT event_key, event_ms + 5000 AS fire_ms FROM d
WHERE event_ms > epoch_ms(arrival_ts) - 5000 AND event_ms + 5000 > (SELECT epoch_ms(max(arrival_ts)) - 5000 FROM counter_events)
