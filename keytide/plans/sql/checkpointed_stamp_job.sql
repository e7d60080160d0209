-- Good first deliveries stamped with their processing time text.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
)
SELECT event_seq, event_key, amount,
       regexp_replace(strftime(CAST(arrival_ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.') ||
                      lpad(CAST((epoch_us(arrival_ts) // 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '') AS processed_at
FROM d WHERE NOT COALESCE(amount % 30 = 0, false)
