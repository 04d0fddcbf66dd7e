-- Distinct candidate emails and whether a stored account holds each.
WITH cand AS (
  SELECT DISTINCT email FROM api_calls WHERE route = '/api/users/register' AND email IS NOT NULL
),
held AS (SELECT DISTINCT email FROM users WHERE email IS NOT NULL)
SELECT c.email, h.email IS NOT NULL AS taken,
       CASE WHEN h.email IS NOT NULL THEN 409 END AS status,
       CASE WHEN h.email IS NOT NULL THEN 'User with same email already exists' END AS message
FROM cand c LEFT JOIN held h ON c.email = h.email
