-- Per root, operator and partition folder: latest version, files and bytes.
WITH f AS (
  SELECT regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 1) AS root,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 2) AS op,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 3) AS part,
         regexp_extract(path, '^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$', 4) AS rest, size_bytes
  FROM checkpoint_files
)
SELECT root AS checkpoint_root, CAST(op AS INTEGER) AS operator_id, CAST(part AS INTEGER) AS partition_id,
       max(CAST(NULLIF(regexp_extract(rest, '^([0-9]+)\.zip$', 1), '') AS BIGINT)) AS latest_version,
       count(*) AS files, SUM(size_bytes) AS bytes
FROM f WHERE op <> '' GROUP BY ALL
