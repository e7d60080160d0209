-- Missing source offset ranges per partition.
WITH o AS (SELECT DISTINCT source_partition, source_offset FROM counter_events),
n AS (SELECT source_partition, source_offset, lead(source_offset) OVER (PARTITION BY source_partition ORDER BY source_offset) AS nxt FROM o)
SELECT source_partition, source_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - source_offset - 1 AS missing
FROM n WHERE nxt - source_offset > 1
