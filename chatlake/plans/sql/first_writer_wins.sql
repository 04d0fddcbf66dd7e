-- Arrival rank of each registration call among calls with the same exact email.
WITH calls AS (
  SELECT seq, any_value(email) AS email FROM api_calls
  WHERE route = '/api/users/register' AND email IS NOT NULL GROUP BY seq
)
SELECT seq, email, CAST(row_number() OVER (PARTITION BY email ORDER BY seq) AS INTEGER) AS arrival_rank,
       row_number() OVER (PARTITION BY email ORDER BY seq) = 1 AS winner,
       count(*) OVER (PARTITION BY email) AS group_size
FROM calls
