-- Distinct requests per client ip and UTC minute.
SELECT ip, to_timestamp((start_time // 60000) * 60) AS minute_start, count(*) AS n
FROM (SELECT DISTINCT * FROM requests) WHERE ip IS NOT NULL GROUP BY 1, 2
