-- Pending timers per checkpoint and hour ahead of it.
SELECT checkpoint_id, CAST(floor((timer_ms - epoch_ms(as_of_ts)) / 3600000) AS BIGINT) AS hours_ahead,
       count(*) AS timers, count(DISTINCT event_key) AS keys
FROM state_rows WHERE timer_ms IS NOT NULL GROUP BY ALL
