-- Rolling sums of new records per key on top of the old checkpoint totals.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), s AS (SELECT event_key, total, as_of_ts FROM state_rows
          WHERE operator_id = 0 AND checkpoint_id = (SELECT max(checkpoint_id) FROM state_rows WHERE operator_id = 0)),
o AS (SELECT event_key, COALESCE(SUM(total), 0) AS init FROM s GROUP BY event_key),
n AS (SELECT * FROM d WHERE arrival_ts >= (SELECT max(as_of_ts) FROM s))
SELECT n.event_seq, n.event_key,
       CAST(COALESCE(o.init, 0) + SUM(COALESCE(n.amount, 0)) OVER w AS BIGINT) AS rolling_total,
       first_value(n.event_ms) OVER w AS first_event_ms
FROM n LEFT JOIN o ON o.event_key IS NOT DISTINCT FROM n.event_key
WINDOW w AS (PARTITION BY n.event_key ORDER BY n.arrival_ts, n.event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
