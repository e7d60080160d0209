-- Readable manifest entries with their sizes and whether each named SST is listed.
WITH f AS (
  SELECT path, content,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 1) AS root,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 2) AS op,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 3) AS part,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 4) AS rest
  FROM checkpoint_files
), m AS (
  SELECT root, op, part, CAST(regexp_extract(rest, '^([0-9]+)\.zip$', 1) AS BIGINT) AS version,
         TRY_CAST(json_extract(substr(content, 4), '$.sstFiles') AS JSON[]) AS entries
  FROM f WHERE op <> '' AND regexp_matches(rest, '^[0-9]+\.zip$') AND starts_with(content, 'v1' || chr(10))
    AND json_valid(substr(content, 4)) AND json_type(json_extract(substr(content, 4), '$.sstFiles')) = 'ARRAY'
), e AS (SELECT root, op, part, version, unnest(entries) AS e FROM m),
s AS (SELECT DISTINCT root, op, part, regexp_extract(rest, '^SSTs/([^/]+)$', 1) AS name FROM f
      WHERE op <> '' AND regexp_matches(rest, '^SSTs/[^/]+$'))
SELECT e.root AS checkpoint_root, CAST(e.op AS INTEGER) AS operator_id, CAST(e.part AS INTEGER) AS partition_id, e.version,
       json_extract_string(e.e, '$.localFileName') AS local_file, json_extract_string(e.e, '$.dfsSstFileName') AS dfs_file,
       CAST(json_extract(e.e, '$.sizeBytes') AS BIGINT) AS listed_bytes,
       EXISTS (SELECT 1 FROM s WHERE s.root = e.root AND s.op = e.op AND s.part = e.part
               AND s.name = json_extract_string(e.e, '$.dfsSstFileName')) AS present
FROM e
