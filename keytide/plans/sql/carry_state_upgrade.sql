-- Old checkpoint totals per key continued with records that arrived after it.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), s AS (SELECT event_key, total, as_of_ts FROM state_rows
          WHERE operator_id = 0 AND checkpoint_id = (SELECT max(checkpoint_id) FROM state_rows WHERE operator_id = 0)),
o AS (SELECT event_key, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS carried_total FROM s GROUP BY event_key),
n AS (SELECT event_key, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS new_total FROM d
      WHERE arrival_ts >= (SELECT max(as_of_ts) FROM s) GROUP BY event_key)
SELECT COALESCE(o.event_key, n.event_key) AS event_key, COALESCE(o.carried_total, 0) AS carried_total,
       COALESCE(n.new_total, 0) AS new_total, COALESCE(o.carried_total, 0) + COALESCE(n.new_total, 0) AS total
FROM o FULL JOIN n ON o.event_key IS NOT DISTINCT FROM n.event_key
