-- Ten keys with the most records and their share of all records.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), c AS (SELECT event_key, count(*) AS records FROM d GROUP BY event_key)
SELECT CAST(row_number() OVER (ORDER BY records DESC, event_key) AS INTEGER) AS rank, event_key, records,
       records / (SELECT SUM(records) FROM c) AS share
FROM c WHERE event_key IS NOT NULL
ORDER BY records DESC, event_key LIMIT 10
