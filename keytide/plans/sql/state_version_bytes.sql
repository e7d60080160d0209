-- Restore bytes per root, operator and state version.
WITH f AS (
  SELECT path, content, size_bytes,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 1) AS root,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 2) AS op,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 4) AS rest
  FROM checkpoint_files
), m AS (
  SELECT path, root, op, size_bytes, CAST(regexp_extract(rest, '^([0-9]+)\.zip$', 1) AS BIGINT) AS version,
         TRY_CAST(json_extract(substr(content, 4), '$.sstFiles') AS JSON[]) AS entries
  FROM f WHERE op <> '' AND regexp_matches(rest, '^[0-9]+\.zip$') AND starts_with(content, 'v1' || chr(10))
    AND json_valid(substr(content, 4)) AND json_type(json_extract(substr(content, 4), '$.sstFiles')) = 'ARRAY'
), b AS (
  SELECT path, root, op, version, size_bytes,
         COALESCE((SELECT SUM(CAST(sz AS BIGINT)) FROM (SELECT DISTINCT json_extract_string(x, '$.dfsSstFileName') AS n,
                   json_extract(x, '$.sizeBytes') AS sz FROM (SELECT unnest(m.entries) AS x))), 0) AS sst
  FROM m
)
SELECT root AS checkpoint_root, CAST(op AS INTEGER) AS operator_id, version, count(*) AS partitions,
       SUM(size_bytes + sst) AS restore_bytes
FROM b GROUP BY ALL
