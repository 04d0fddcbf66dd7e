-- Each key of a recorded lookup-by-id statement resolved to the public user it returns.
WITH keys AS (
  SELECT DISTINCT params[1] AS lookup_key FROM db_statements WHERE contains(query, 'where "users"."id" = $1')
),
u AS (SELECT DISTINCT id, name, email, image_url, created_at, updated_at FROM users WHERE id IS NOT NULL)
SELECT k.lookup_key, CASE WHEN u.id IS NULL THEN 404 ELSE 200 END AS status,
       CASE WHEN u.id IS NULL THEN 'User not found' END AS message,
       u.id, u.name, u.email, u.image_url, u.created_at, u.updated_at
FROM keys k LEFT JOIN u ON k.lookup_key = u.id
