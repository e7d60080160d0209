-- One summary row per key over first deliveries.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_key, count(*) AS records, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total,
       min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(DISTINCT CAST(make_timestamp(event_ms * 1000) AS DATE)) AS active_days,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - event_ms * 1000 >= 5000000) AS late_records
FROM d GROUP BY event_key
