-- Sessions of each client ip: requests separated by more than 30 minutes of inactivity start a new one.
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM requests) WHERE ip IS NOT NULL),
g AS (SELECT *, start_time - lag(start_time) OVER (PARTITION BY ip ORDER BY start_time) AS gap FROM d),
s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY start_time RANGE UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT ip, min(start_time) AS session_start, max(start_time) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status >= 500) AS errors
FROM s GROUP BY ip, sid
