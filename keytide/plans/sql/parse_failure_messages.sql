-- Normalized outcome, error class, bad value and dot spacing per attempt.
SELECT attempt_id, job_id, run_id,
       upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) AS outcome_norm,
       CASE WHEN regexp_matches(error_text, 'Bad data \[-?[0-9]+\]') THEN 'bad_data'
            WHEN error_text IS NOT NULL THEN 'other' ELSE 'none' END AS error_class,
       TRY_CAST(NULLIF(regexp_extract(error_text, 'Bad data \[(-?[0-9]+)\]', 1), '') AS BIGINT) AS bad_value,
       CASE WHEN regexp_matches(error_text, 'Bad data \[-?[0-9]+\]') THEN
            CASE regexp_extract(error_text, 'Bad data \[-?[0-9]+\]( \.\.\.|\.\.\.)?', 1)
                 WHEN ' ...' THEN true WHEN '...' THEN false END END AS spaced_dots
FROM job_attempts
