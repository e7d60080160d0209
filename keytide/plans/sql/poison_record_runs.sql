-- Longest streak of consecutive failures on the same bad value per run.
WITH a AS (
  SELECT run_id, job_id, attempt_no,
         CASE WHEN upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) = 'FAILED'
              THEN TRY_CAST(NULLIF(regexp_extract(error_text, 'Bad data \[(-?[0-9]+)\]', 1), '') AS BIGINT) END AS v
  FROM job_attempts
), l AS (
  SELECT *, lag(v) OVER (PARTITION BY run_id ORDER BY attempt_no) AS pv FROM a
), s AS (
  SELECT *, SUM(CASE WHEN v IS NOT NULL AND v IS NOT DISTINCT FROM pv THEN 0 ELSE 1 END)
              OVER (PARTITION BY run_id ORDER BY attempt_no ROWS UNBOUNDED PRECEDING) AS sid
  FROM l
), g AS (SELECT run_id, job_id, sid, v, count(*) AS streak FROM s WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY streak DESC, v) AS rn FROM g)
SELECT run_id, job_id, v AS bad_value, streak FROM r WHERE rn = 1 AND streak >= 2
