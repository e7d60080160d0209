-- Keys whose profile zone is missing or not a known zone name, with their record counts.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), c AS (SELECT event_key, count(*) AS records FROM d GROUP BY event_key)
SELECT p.event_key, p.zone AS stored_zone, COALESCE(c.records, 0) AS records
FROM key_profiles p LEFT JOIN c ON c.event_key = p.event_key
WHERE p.zone IS NULL OR p.zone NOT IN (SELECT name FROM pg_timezone_names())
