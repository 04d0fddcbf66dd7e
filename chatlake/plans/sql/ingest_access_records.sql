-- Rows read, distinct rows written and request ids assigned per UTC day of the request start.
WITH r AS (SELECT CAST(epoch_ms(start_time) AS DATE) AS day, count(*) AS rows_read FROM requests GROUP BY 1),
w AS (
  SELECT CAST(epoch_ms(start_time) AS DATE) AS day, count(*) AS rows_written,
         count(*) FILTER (WHERE request_id IS NULL) AS ids_assigned
  FROM (SELECT DISTINCT * FROM requests) GROUP BY 1
)
SELECT r.day, r.rows_read, coalesce(w.rows_written, 0) AS rows_written, coalesce(w.ids_assigned, 0) AS ids_assigned
FROM r LEFT JOIN w ON r.day = w.day
