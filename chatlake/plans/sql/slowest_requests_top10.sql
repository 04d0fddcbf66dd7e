-- The ten slowest distinct requests per UTC day and route.
WITH d AS (
  SELECT CAST(epoch_ms(start_time) AS DATE) AS day, base_url || path AS route, end_time - start_time AS duration_ms, *
  FROM (SELECT DISTINCT * FROM requests) WHERE end_time >= start_time
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day, route ORDER BY duration_ms DESC, start_time, request_id NULLS LAST,
                                   ip NULLS LAST, status NULLS LAST, end_time) AS rk
  FROM d
)
SELECT day, route, CAST(rk AS INTEGER) AS rank, request_id, ip, status, duration_ms FROM r WHERE rk <= 10
