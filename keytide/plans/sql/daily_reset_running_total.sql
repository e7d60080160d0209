-- Running total per record that restarts at each local midnight of the key.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), z AS (
  SELECT p.event_key, CASE WHEN p.zone IN (SELECT name FROM pg_timezone_names()) THEN p.zone ELSE 'UTC' END AS zone_used
  FROM key_profiles p
), r AS (
  SELECT d.*, CAST(timezone(COALESCE(z.zone_used, 'UTC'), make_timestamptz(d.event_ms * 1000)) AS DATE) AS local_date
  FROM d LEFT JOIN z ON d.event_key = z.event_key WHERE d.event_ms IS NOT NULL
)
SELECT event_seq, event_key, local_date,
       CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY event_key, local_date ORDER BY arrival_ts, event_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM r
