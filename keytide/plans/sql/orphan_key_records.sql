-- Keys without a profile: records, total and first arrival.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_key, count(*) AS records, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total, min(arrival_ts) AS first_arrival
FROM d WHERE event_key IS NOT NULL AND event_key NOT IN (SELECT event_key FROM key_profiles WHERE event_key IS NOT NULL)
GROUP BY event_key
