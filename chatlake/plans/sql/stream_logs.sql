-- JSON lines per log channel and UTC date: every record in app, errors in error, all others in access.
WITH recs AS (
  SELECT CAST(epoch_ms(end_time) AS DATE) AS log_date, 'info' AS level FROM requests
  UNION ALL SELECT CAST(timezone('UTC', ts) AS DATE), 'debug' FROM db_statements
  UNION ALL SELECT CAST(timezone('UTC', ts) AS DATE), 'error' FROM failures WHERE coalesce((kind IN ('exception', 'object') OR (kind = 'result' AND code = 500) OR kind NOT IN ('not_found', 'empty', 'result')), false)
),
lines AS (
  SELECT 'app' AS channel, log_date FROM recs
  UNION ALL SELECT CASE WHEN level = 'error' THEN 'error' ELSE 'access' END, log_date FROM recs
)
SELECT channel, log_date, count(*) AS lines FROM lines GROUP BY 1, 2
