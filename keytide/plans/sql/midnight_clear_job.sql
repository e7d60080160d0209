WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_seq, event_key, strftime(arrival_ts AT TIME ZONE 'UTC', '%H:%M:%S') AS clock,
       CAST(SUM(COALESCE(amount, 0)) OVER (
         PARTITION BY event_key, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) ORDER BY arrival_ts, event_seq
         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM d
