-- Listed SST files that no readable manifest of their partition names.
WITH f AS (
  SELECT path, content, size_bytes, modified_ts,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 1) AS root,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 2) AS op,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 3) AS part,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 4) AS rest
  FROM checkpoint_files
), named AS (
  SELECT DISTINCT root, op, part, json_extract_string(unnest(TRY_CAST(json_extract(substr(content, 4), '$.sstFiles') AS JSON[])), '$.dfsSstFileName') AS name
  FROM f WHERE op <> '' AND regexp_matches(rest, '^[0-9]+\.zip$') AND starts_with(content, 'v1' || chr(10))
    AND json_valid(substr(content, 4)) AND json_type(json_extract(substr(content, 4), '$.sstFiles')) = 'ARRAY'
)
SELECT path, root AS checkpoint_root, CAST(op AS INTEGER) AS operator_id, CAST(part AS INTEGER) AS partition_id, size_bytes, modified_ts
FROM f WHERE op <> '' AND regexp_matches(rest, '^SSTs/[^/]+$')
  AND NOT EXISTS (SELECT 1 FROM named n WHERE n.root = f.root AND n.op = f.op AND n.part = f.part
                  AND n.name = regexp_extract(f.rest, '^SSTs/([^/]+)$', 1))
