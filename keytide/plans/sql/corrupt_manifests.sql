-- State-version files a restore would fail on, with the first problem.
WITH f AS (
  SELECT path, content,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 1) AS root,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 2) AS op,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 3) AS part,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 4) AS rest
  FROM checkpoint_files
), s AS (SELECT DISTINCT root, op, part, regexp_extract(rest, '^SSTs/([^/]+)$', 1) AS name FROM f
         WHERE op <> '' AND regexp_matches(rest, '^SSTs/[^/]+$')),
m AS (
  SELECT *, CASE WHEN content IS NULL THEN 'missing'
                 WHEN NOT starts_with(content, 'v1' || chr(10)) THEN 'bad_header'
                 WHEN NOT json_valid(substr(content, 4)) THEN 'bad_json'
                 WHEN json_type(CAST(substr(content, 4) AS JSON)) <> 'OBJECT' THEN 'bad_json'
                 WHEN COALESCE(json_type(json_extract(CAST(substr(content, 4) AS JSON), '$.sstFiles')), '') <> 'ARRAY' THEN 'bad_json' END AS p,
            CASE WHEN json_valid(substr(content, 4)) THEN json_extract(CAST(substr(content, 4) AS JSON), '$.sstFiles') END AS ssts
  FROM f WHERE op <> '' AND regexp_matches(rest, '^[0-9]+\.zip$')
), p2 AS (
  SELECT *, CASE WHEN p IS NULL AND EXISTS (
              SELECT 1 FROM (SELECT json_extract_string(unnest(TRY_CAST(m.ssts AS JSON[])), '$.dfsSstFileName') AS name) x
              WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.root = m.root AND s.op = m.op AND s.part = m.part AND s.name = x.name))
            THEN 'missing_sst' ELSE p END AS problem
  FROM m
)
SELECT path, root AS checkpoint_root, CAST(op AS INTEGER) AS operator_id, CAST(part AS INTEGER) AS partition_id,
       CAST(regexp_extract(rest, '^([0-9]+)\.zip$', 1) AS BIGINT) AS version, problem
FROM p2 WHERE problem IS NOT NULL
