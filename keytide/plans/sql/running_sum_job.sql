-- Per-key running sum over first deliveries in arrival order.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_seq, event_key, arrival_ts, amount,
       CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY event_key ORDER BY arrival_ts, event_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM d
