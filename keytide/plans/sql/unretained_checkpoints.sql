-- Checkpoint roots left on storage by jobs that do not retain checkpoints.
WITH f AS (
  SELECT NULLIF(regexp_extract(path, '^(.*?)(/state/|/offsets/|/commits/|/metadata$)', 1), '') AS root, size_bytes, modified_ts
  FROM checkpoint_files
), r AS (
  SELECT root, count(*) AS files, SUM(size_bytes) AS bytes, max(modified_ts) AS last_modified FROM f
  WHERE root IS NOT NULL GROUP BY root
)
SELECT r.root AS checkpoint_root, j.job_id, r.files, r.bytes, r.last_modified
FROM r JOIN job_configs j ON j.job_name = regexp_extract(r.root, '^[a-z0-9]+://[^/]+/([^/]+)/[^/]+$', 1)
WHERE NOT j.retain_checkpoints
