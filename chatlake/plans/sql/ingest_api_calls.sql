-- Rows read, distinct calls and replayed deliveries per captured route.
SELECT route, count(*) AS rows_read, count(DISTINCT seq) AS calls, count(*) - count(DISTINCT seq) AS replays
FROM api_calls GROUP BY route
