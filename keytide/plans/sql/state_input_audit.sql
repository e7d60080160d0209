WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), s AS (
  SELECT checkpoint_id, event_key, COALESCE(total, 0) AS total FROM state_rows WHERE operator_id = 0
), c AS (
  SELECT checkpoint_id, max(as_of_ts) AS as_of FROM state_rows WHERE operator_id = 0 GROUP BY 1
), p AS (
  SELECT checkpoint_id AS id, lag(checkpoint_id) OVER w AS before, lag(as_of) OVER w AS start, as_of AS stop
  FROM c WINDOW w AS (ORDER BY checkpoint_id)
), u AS (
  SELECT p.id, event_key, total AS state_change, 0 AS input_change FROM s JOIN p ON s.checkpoint_id = p.id WHERE before IS NOT NULL
  UNION ALL SELECT p.id, event_key, -total, 0 FROM s JOIN p ON s.checkpoint_id = p.before
  UNION ALL SELECT p.id, event_key, 0, COALESCE(amount, 0) FROM d JOIN p ON d.arrival_ts >= p.start AND d.arrival_ts < p.stop
)
SELECT id AS checkpoint_id, event_key, CAST(SUM(state_change) AS BIGINT) AS state_change, CAST(SUM(input_change) AS BIGINT) AS input_change,
       CAST(SUM(state_change) - SUM(input_change) AS BIGINT) AS difference
FROM u GROUP BY id, event_key
