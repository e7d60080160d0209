-- Per key and distinct timer at arrival + 5 s: total of records arrived by then.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), v AS (SELECT event_key, epoch_us(arrival_ts) AS t, SUM(COALESCE(amount, 0)) AS amt FROM d GROUP BY ALL),
c AS (SELECT event_key, t, SUM(amt) OVER (PARTITION BY event_key ORDER BY t) AS cum FROM v),
f AS (SELECT DISTINCT event_key, t + 5000000 AS fire FROM v)
SELECT f.event_key, make_timestamp(f.fire) AS fire_ts,
       CAST((SELECT max_by(c.cum, c.t) FROM c WHERE c.event_key IS NOT DISTINCT FROM f.event_key
             AND c.t <= f.fire) AS BIGINT) AS total
FROM f
