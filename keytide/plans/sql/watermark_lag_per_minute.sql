-- Per arrival minute: arrivals, highest in-span event time so far, watermark and lag.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), m AS (
  SELECT date_trunc('minute', CAST(arrival_ts AS TIMESTAMP)) AS minute_start, count(*) AS arrived,
         max(CASE WHEN event_ms >= 1772323200000 AND event_ms < 1775001600000 THEN event_ms END) AS mx
  FROM d GROUP BY 1
), r AS (
  SELECT minute_start, arrived, max(mx) OVER (ORDER BY minute_start ROWS UNBOUNDED PRECEDING) AS max_event_ms FROM m
)
SELECT minute_start, arrived, max_event_ms, max_event_ms - 5000 AS watermark_ms,
       epoch_ms(minute_start) + 60000 - (max_event_ms - 5000) AS lag_ms
FROM r
