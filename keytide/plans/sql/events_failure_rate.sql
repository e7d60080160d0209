-- Error events per user within the preceding day of each error event.
WITH b AS (SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts FROM events
           WHERE event_type = 'error' AND ts IS NOT NULL)
SELECT b.event_id, b.user_id, b.ts,
       CAST((SELECT count(*) FROM b b2 WHERE b2.user_id IS NOT DISTINCT FROM b.user_id
              AND b2.ts BETWEEN b.ts - INTERVAL 1 DAY AND b.ts) AS BIGINT) AS failure_count,
       (SELECT count(*) FROM b b2 WHERE b2.user_id IS NOT DISTINCT FROM b.user_id
              AND b2.ts BETWEEN b.ts - INTERVAL 1 DAY AND b.ts) > 5 AS exceeded
FROM b
