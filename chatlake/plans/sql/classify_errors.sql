-- Public status, message and detail of each failure, and whether it reaches the error log.
WITH f AS (SELECT *, coalesce((kind IN ('exception', 'object') OR (kind = 'result' AND code = 500) OR kind NOT IN ('not_found', 'empty', 'result')), false) AS server FROM failures)
SELECT request_id, kind,
       CAST(CASE WHEN kind = 'not_found' THEN 404 WHEN kind = 'empty' OR server THEN 500 ELSE code END AS INTEGER) AS status,
       CASE WHEN kind = 'not_found' THEN 'Route ' || path || ' not found'
            WHEN kind = 'empty' OR server THEN 'Internal server error' ELSE message END AS message,
       CASE WHEN kind = 'result' AND NOT server THEN error END AS detail,
       server AS log_error, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS timestamp
FROM f
