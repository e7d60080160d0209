-- Every delivered row as tuple text.
SELECT event_seq, '(' || COALESCE(event_key, 'null') || ',' || COALESCE(CAST(amount AS VARCHAR), 'null') || ')' AS line
FROM counter_events
