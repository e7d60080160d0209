-- Per key and distinct timer at event time + 5 s: total of records at or before it.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), v AS (SELECT event_key, event_ms, SUM(COALESCE(amount, 0)) AS amt FROM d WHERE event_ms IS NOT NULL GROUP BY ALL),
c AS (SELECT event_key, event_ms, SUM(amt) OVER (PARTITION BY event_key ORDER BY event_ms) AS cum FROM v),
f AS (SELECT DISTINCT event_key, event_ms + 5000 AS fire_ms FROM v)
SELECT f.event_key, f.fire_ms,
       CAST((SELECT max_by(c.cum, c.event_ms) FROM c WHERE c.event_key IS NOT DISTINCT FROM f.event_key
             AND c.event_ms <= f.fire_ms) AS BIGINT) AS total
FROM f
