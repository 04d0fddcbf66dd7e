-- Distinct requests per UTC day, route and status.
SELECT CAST(epoch_ms(start_time) AS DATE) AS day, base_url || path AS route, status, count(*) AS n
FROM (SELECT DISTINCT * FROM requests) GROUP BY 1, 2, 3
