-- Good records per key until its bad records exceed three.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), b AS (
  SELECT d.*, COALESCE(d.amount % j.bad_modulus = 0, false) AS bad
  FROM d JOIN job_configs j USING (job_id)
), n AS (
  SELECT *, SUM(CASE WHEN bad THEN 1 ELSE 0 END) OVER (PARTITION BY event_key ORDER BY arrival_ts, event_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM b
)
SELECT event_seq, event_key, amount, CAST(n AS INTEGER) AS failures_before FROM n WHERE NOT bad AND n <= 3
