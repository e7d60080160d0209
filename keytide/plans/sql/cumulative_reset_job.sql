-- Hourly cumulative totals per key, reset at UTC midnight, quiet hours included.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), p AS (
  SELECT event_key, event_ms - ((event_ms % 86400000) + 86400000) % 86400000 AS pstart,
         COALESCE(amount, 0) AS amt, event_ms
  FROM d WHERE event_ms IS NOT NULL
), g AS (SELECT event_key, pstart, min((event_ms - pstart) // 3600000) AS first_idx FROM p GROUP BY ALL),
t AS (SELECT event_key, pstart, unnest(range(first_idx, 24)) AS i FROM g)
SELECT t.event_key, make_timestamp((t.pstart + (t.i + 1) * 3600000) * 1000) AS tick_end,
       CAST(COALESCE((SELECT SUM(p.amt) FROM p WHERE p.event_key IS NOT DISTINCT FROM t.event_key
              AND p.pstart = t.pstart AND p.event_ms < t.pstart + (t.i + 1) * 3600000), 0) AS BIGINT) AS total
FROM t
