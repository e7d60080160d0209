-- Running spend per user in event_id order; equal event_ids share a total.
SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts,
       CAST(SUM(COALESCE(CAST(ROUND(value * 100) AS BIGINT), 0))
            OVER (PARTITION BY user_id ORDER BY event_id
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_cents
FROM events
