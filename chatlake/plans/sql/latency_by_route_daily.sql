-- Request count and nearest-rank p50, p95, p99 and maximum duration per UTC day and route.
WITH d AS (
  SELECT CAST(epoch_ms(start_time) AS DATE) AS day, base_url || path AS route, end_time - start_time AS duration_ms
  FROM (SELECT DISTINCT * FROM requests) WHERE end_time >= start_time
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day, route ORDER BY duration_ms) AS rk,
         count(*) OVER (PARTITION BY day, route) AS n
  FROM d
)
SELECT day, route, any_value(n) AS n,
       min(duration_ms) FILTER (WHERE rk >= ceil(n * 50 / 100)) AS p50_ms,
       min(duration_ms) FILTER (WHERE rk >= ceil(n * 95 / 100)) AS p95_ms,
       min(duration_ms) FILTER (WHERE rk >= ceil(n * 99 / 100)) AS p99_ms,
       max(duration_ms) AS max_ms
FROM r GROUP BY 1, 2
