-- Re-delivery per source partition.
WITH o AS (
  SELECT source_partition, source_offset, count(*) AS n, max(attempt > 1) AS replayed,
         (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) // 1000 AS delay
  FROM counter_events GROUP BY ALL
)
SELECT source_partition, count(*) AS offsets, count(*) FILTER (WHERE replayed) AS replayed_offsets,
       max(delay) AS max_redelivery_ms, SUM(n) AS deliveries
FROM o GROUP BY source_partition
