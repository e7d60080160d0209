-- Per key and local calendar day (key's zone, UTC fallback): records and total.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), z AS (
  SELECT p.event_key, CASE WHEN p.zone IN (SELECT name FROM pg_timezone_names()) THEN p.zone ELSE 'UTC' END AS zone_used
  FROM key_profiles p
), r AS (
  SELECT d.event_key, COALESCE(z.zone_used, 'UTC') AS zone_used, d.event_ms, d.amount
  FROM d LEFT JOIN z ON d.event_key = z.event_key WHERE d.event_ms IS NOT NULL
)
SELECT event_key, zone_used, CAST(timezone(zone_used, make_timestamptz(event_ms * 1000)) AS DATE) AS local_date,
       count(*) AS records, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total
FROM r GROUP BY ALL
