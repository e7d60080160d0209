-- Files that are older than what each root's newest restorable version needs.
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
), s AS (
  SELECT DISTINCT root, op, part, regexp_extract(rest, '^SSTs/([^/]+)$', 1) AS name FROM f WHERE op <> '' AND regexp_matches(rest, '^SSTs/[^/]+$')
), broken AS (
  SELECT DISTINCT e.root, e.op, e.part, e.version
  FROM (SELECT root, op, part, version, json_extract_string(unnest(entries), '$.dfsSstFileName') AS name FROM m) e
  LEFT JOIN s USING (root, op, part, name) WHERE s.name IS NULL
), p AS (SELECT root, count(DISTINCT (op, part)) AS n FROM f WHERE op <> '' GROUP BY root),
v AS (
  SELECT m.root, m.version FROM m ANTI JOIN broken USING (root, op, part, version) JOIN p USING (root)
  WHERE EXISTS (SELECT 1 FROM checkpoint_files c WHERE c.path = m.root || '/commits/' || (m.version - 1))
  GROUP BY m.root, m.version, p.n HAVING count(DISTINCT (m.op, m.part)) = p.n
), r AS (
  SELECT p.root, (SELECT max(CAST(regexp_extract(rest, '^([0-9]+)\.zip$', 1) AS BIGINT)) FROM f WHERE f.root = p.root AND op <> '' AND regexp_matches(rest, '^[0-9]+\.zip$')) AS newest,
         (SELECT max(version) FROM v WHERE v.root = p.root) AS restore
  FROM p
), z AS (
  SELECT f.root, f.op, f.part, c.modified_ts AS since, r.restore
  FROM f JOIN r ON f.root = r.root AND f.rest = r.restore || '.zip' JOIN checkpoint_files c ON c.path = f.path
)
SELECT DISTINCT c.path, r.root AS checkpoint_root, c.size_bytes
FROM checkpoint_files c JOIN r ON r.restore IS NOT NULL AND starts_with(c.path, r.root || '/')
LEFT JOIN f ON f.path = c.path AND f.op <> '' LEFT JOIN z ON z.root = f.root AND z.op = f.op AND z.part = f.part
WHERE TRY_CAST(regexp_extract(substr(c.path, len(r.root) + 1), '^/(offsets|commits)/([0-9]+)$', 2) AS BIGINT) < r.restore - 1
   OR TRY_CAST(regexp_extract(f.rest, '^([0-9]+)\.zip$', 1) AS BIGINT) < r.restore
   OR TRY_CAST(regexp_extract(f.rest, '^\.([0-9]+)\.zip\.crc$', 1) AS BIGINT) < r.restore
   OR (starts_with(f.rest, 'SSTs/') AND c.modified_ts < z.since AND NOT EXISTS (
         SELECT 1 FROM m WHERE m.root = f.root AND m.op = f.op AND m.part = f.part AND m.version = r.restore
           AND list_contains(list_transform(m.entries, lambda e: json_extract_string(e, '$.dfsSstFileName')), substr(f.rest, 6))))
