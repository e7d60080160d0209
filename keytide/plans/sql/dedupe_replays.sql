-- Earliest delivery per record with its number of deliveries.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY event_seq) AS deliveries,
         row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) AS rn
  FROM counter_events
) WHERE rn = 1
