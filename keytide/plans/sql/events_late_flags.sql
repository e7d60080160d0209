-- Derived arrival time and processing-clock lateness flag per event.
SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts,
       CAST(ts AS TIMESTAMP) + to_seconds(CAST((event_id * 7) % 11 AS BIGINT)) AS arrival_ts,
       CAST(ts AS TIMESTAMP) <= CAST(ts AS TIMESTAMP) + to_seconds(CAST((event_id * 7) % 11 AS BIGINT)) - INTERVAL 5 SECOND AS is_late
FROM events WHERE ts IS NOT NULL
