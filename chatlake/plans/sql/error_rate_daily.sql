-- Distinct requests, server errors, client errors and server-error share per UTC day.
SELECT CAST(epoch_ms(start_time) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM requests) GROUP BY 1
