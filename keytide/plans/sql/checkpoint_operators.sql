-- Per root and operator: partition folders, newest version, bytes, schema present.
WITH f AS (
  SELECT size_bytes,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/(.*)$', 1) AS root,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/(.*)$', 2) AS op,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/(.*)$', 3) AS rest,
         NULLIF(regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 3), '') AS part,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 4) AS prest
  FROM checkpoint_files
)
SELECT root AS checkpoint_root, CAST(op AS INTEGER) AS operator_id, count(DISTINCT part) AS partitions,
       max(CASE WHEN part IS NOT NULL THEN CAST(NULLIF(regexp_extract(prest, '^([0-9]+)\.zip$', 1), '') AS BIGINT) END) AS latest_version,
       SUM(size_bytes) AS bytes, bool_or(starts_with(rest, '_stateSchema/')) AS has_schema
FROM f WHERE op <> '' GROUP BY ALL
