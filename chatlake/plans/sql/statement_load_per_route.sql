-- Statements and distinct requests per request route and statement text.
WITH r AS (SELECT DISTINCT request_id, base_url || path AS route FROM requests WHERE request_id IS NOT NULL)
SELECT r.route, s.query, count(*) AS statements, count(DISTINCT s.request_id) AS requests
FROM db_statements s JOIN r ON s.request_id = r.request_id
GROUP BY 1, 2
