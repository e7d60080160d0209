-- Validity and first failing reason of every delivered row.
WITH r AS (
  SELECT event_seq, source_partition, source_offset, arrival_ts,
         CASE WHEN event_key IS NULL OR regexp_replace(event_key, '^\s+|\s+$', '', 'g') = '' THEN 'null_key'
              WHEN amount IS NULL THEN 'null_amount'
              WHEN event_ms IS NULL THEN 'null_event_time'
              WHEN event_ms < 1772323200000 OR event_ms >= 1775001600000 THEN 'event_time_out_of_range' END AS reason
  FROM counter_events
)
SELECT event_seq, source_partition, source_offset, arrival_ts, reason IS NULL AS valid, reason FROM r
