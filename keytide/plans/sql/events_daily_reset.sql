-- Running spend per user and UTC day, in event_id order.
SELECT event_id, user_id, CAST(ts AS DATE) AS day,
       CAST(SUM(COALESCE(CAST(ROUND(value * 100) AS BIGINT), 0))
            OVER (PARTITION BY user_id, CAST(ts AS DATE) ORDER BY event_id
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_cents
FROM events
WHERE ts IS NOT NULL
