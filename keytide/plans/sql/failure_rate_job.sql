-- Bad records per key with the key's failures in the preceding five seconds.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), b AS (
  SELECT d.event_seq, d.event_key, d.arrival_ts FROM d JOIN job_configs j USING (job_id)
  WHERE d.amount % j.bad_modulus = 0
)
SELECT event_seq, event_key, arrival_ts,
       count(*) OVER w AS failure_count, count(*) OVER w > 5 AS exceeded
FROM b
WINDOW w AS (PARTITION BY event_key ORDER BY epoch_us(arrival_ts) RANGE BETWEEN 5000000 PRECEDING AND CURRENT ROW)
