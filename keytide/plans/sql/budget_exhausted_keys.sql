-- Keys whose bad records exceeded their failure budget: when it ran out, good records held back.
WITH d AS (
  SELECT * FROM counter_events
  QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY arrival_ts, attempt) = 1
), b AS (
  SELECT d.event_seq, d.event_key, d.arrival_ts, COALESCE(d.amount % j.bad_modulus = 0, false) AS bad,
         COALESCE(p.max_failures, j.max_restarts) AS budget
  FROM d JOIN job_configs j USING (job_id) LEFT JOIN key_profiles p ON p.event_key = d.event_key
), n AS (
  SELECT *, SUM(CASE WHEN bad THEN 1 ELSE 0 END) OVER (PARTITION BY event_key ORDER BY arrival_ts, event_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failures FROM b
)
SELECT event_key, CAST(max(budget) AS INTEGER) AS budget, arg_min(arrival_ts, (arrival_ts, event_seq)) AS exhausted_at,
       count(*) FILTER (WHERE NOT bad) AS held_back
FROM n WHERE budget IS NOT NULL AND failures > budget
GROUP BY event_key
