-- The debug record of each issued statement: text and parameter count, no parameter values.
SELECT ts, request_id, 'debug' AS level, 'db query' AS message, query, CAST(len(params) AS INTEGER) AS param_count
FROM db_statements
