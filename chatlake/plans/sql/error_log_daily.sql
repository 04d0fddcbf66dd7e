-- Failures per UTC day, public status and error-log flag.
WITH f AS (SELECT *, coalesce((kind IN ('exception', 'object') OR (kind = 'result' AND code = 500) OR kind NOT IN ('not_found', 'empty', 'result')), false) AS server FROM failures)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(CASE WHEN kind = 'not_found' THEN 404 WHEN kind = 'empty' OR server THEN 500 ELSE code END AS INTEGER) AS status,
       server AS log_error, count(*) AS n
FROM f GROUP BY 1, 2, 3
