-- Planned, committed and uncommitted micro-batches per checkpoint root.
WITH b AS (
  SELECT regexp_extract(path, '^(.*?)/(offsets|commits)/([0-9]+)$', 1) AS root,
         regexp_extract(path, '^(.*?)/(offsets|commits)/([0-9]+)$', 2) AS kind,
         CAST(NULLIF(regexp_extract(path, '^(.*?)/(offsets|commits)/([0-9]+)$', 3), '') AS BIGINT) AS b
  FROM checkpoint_files
), p AS (SELECT DISTINCT root, b FROM b WHERE kind = 'offsets'),
c AS (SELECT DISTINCT root, b FROM b WHERE kind = 'commits')
SELECT p.root AS checkpoint_root, max(p.b) AS last_planned, (SELECT max(c.b) FROM c WHERE c.root = p.root) AS last_committed,
       COALESCE(list_sort(list(p.b) FILTER (WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.root = p.root AND c.b = p.b))), []) AS uncommitted
FROM p GROUP BY p.root
