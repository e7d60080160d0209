-- Keys added, removed or changed between consecutive checkpoints.
WITH s AS (SELECT checkpoint_id, event_key, total FROM state_rows WHERE operator_id = 0),
ids AS (SELECT checkpoint_id AS c, lag(checkpoint_id) OVER (ORDER BY checkpoint_id) AS p
        FROM (SELECT DISTINCT checkpoint_id FROM s)),
cur AS (SELECT ids.c, s.event_key, s.total FROM s JOIN ids ON s.checkpoint_id = ids.c WHERE ids.p IS NOT NULL),
prev AS (SELECT ids.c, s.event_key, s.total FROM s JOIN ids ON s.checkpoint_id = ids.p)
SELECT COALESCE(cur.c, prev.c) AS checkpoint_id, COALESCE(cur.event_key, prev.event_key) AS event_key,
       CASE WHEN prev.c IS NULL THEN 'added' WHEN cur.c IS NULL THEN 'removed' ELSE 'changed' END AS change,
       prev.total AS old_total, cur.total AS new_total
FROM cur FULL JOIN prev ON cur.c = prev.c AND cur.event_key IS NOT DISTINCT FROM prev.event_key
WHERE prev.c IS NULL OR cur.c IS NULL OR cur.total IS DISTINCT FROM prev.total
