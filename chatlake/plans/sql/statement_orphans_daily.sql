-- Statements per UTC day, those without a request id, and those whose request id has no access record.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS statements,
       count(*) FILTER (WHERE request_id IS NULL) AS without_request_id,
       count(*) FILTER (WHERE request_id IS NOT NULL
                        AND request_id NOT IN (SELECT request_id FROM requests WHERE request_id IS NOT NULL))
         AS unmatched
FROM db_statements GROUP BY 1
