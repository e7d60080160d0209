-- Display text per record: zone clock, processing time text, error message.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), z AS (
  SELECT p.event_key, CASE WHEN p.zone IN (SELECT name FROM pg_timezone_names()) THEN p.zone ELSE 'UTC' END AS zone_used
  FROM key_profiles p
)
SELECT d.event_seq,
       strftime(timezone(COALESCE(z.zone_used, 'UTC'), make_timestamptz(d.event_ms * 1000)), '%H:%M:%S') AS clock,
       regexp_replace(strftime(CAST(d.arrival_ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.') ||
                      lpad(CAST((epoch_us(d.arrival_ts) // 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '') AS processed_at,
       CASE WHEN d.amount % j.bad_modulus = 0 THEN replace(j.error_template, '%d', CAST(d.amount AS VARCHAR)) END AS message
FROM d JOIN job_configs j USING (job_id) LEFT JOIN z ON z.event_key = d.event_key
