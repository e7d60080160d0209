WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), r AS (
  SELECT event_key, COALESCE(amount, 0) AS amount, epoch_us(arrival_ts) AS arrival_us,
         CAST(floor(event_ms / 86400000.0) AS BIGINT) AS n
  FROM d WHERE event_ms IS NOT NULL
)
SELECT event_key, CAST(DATE '1970-01-01' + CAST(n AS INTEGER) AS DATE) AS day,
       CAST(COALESCE(SUM(amount) FILTER (WHERE arrival_us < ((n + 1) * 86400000 + 5000) * 1000), 0) AS BIGINT) AS closed_total,
       count(*) FILTER (WHERE arrival_us >= ((n + 1) * 86400000 + 5000) * 1000) AS late_records,
       CAST(SUM(amount) AS BIGINT) AS corrected_total
FROM r GROUP BY event_key, n
