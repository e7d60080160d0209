-- Non-error events per user while its error count stays within budget 0 or 3.
WITH n AS (
  SELECT event_id, user_id, COALESCE(event_type = 'error', false) AS bad,
         SUM(CASE WHEN event_type = 'error' THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_id
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failures_before
  FROM events
)
SELECT CAST(b.budget AS INTEGER) AS budget, event_id, user_id, CAST(failures_before AS BIGINT) AS failures_before
FROM n, (VALUES (0), (3)) b(budget)
WHERE NOT bad AND failures_before <= b.budget
