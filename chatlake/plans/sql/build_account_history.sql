-- Every version of every distinct users row, each column taken from the last update that lists it.
WITH u AS (SELECT DISTINCT * FROM users),
c AS (SELECT DISTINCT * FROM user_changes WHERE op = 'update'),
v AS (
  SELECT user_id, changed_at FROM c GROUP BY user_id, changed_at
  UNION ALL SELECT DISTINCT id, NULL FROM u
),
n AS (
  SELECT user_id, changed_at AS valid_from,
         row_number() OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)::INT AS version,
         lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to
  FROM v
),
s AS (
  SELECT n.user_id, n.version,
         arg_max_null(c.name, (c.changed_at, c.change_id)) FILTER (WHERE list_contains(c.set_columns, 'name')) AS name,
         count(*) FILTER (WHERE list_contains(c.set_columns, 'name')) AS names,
         arg_max_null(c.email, (c.changed_at, c.change_id)) FILTER (WHERE list_contains(c.set_columns, 'email')) AS email,
         count(*) FILTER (WHERE list_contains(c.set_columns, 'email')) AS emails,
         arg_max_null(c.image_url, (c.changed_at, c.change_id)) FILTER (WHERE list_contains(c.set_columns, 'image_url')) AS image_url,
         count(*) FILTER (WHERE list_contains(c.set_columns, 'image_url')) AS images
  FROM n JOIN c ON c.user_id = n.user_id AND c.changed_at <= n.valid_from
  GROUP BY n.user_id, n.version
)
SELECT u.id AS user_id, coalesce(n.version, 1) AS version,
       CASE WHEN s.names > 0 THEN s.name ELSE u.name END AS name,
       CASE WHEN s.emails > 0 THEN s.email ELSE u.email END AS email,
       CASE WHEN s.images > 0 THEN s.image_url ELSE u.image_url END AS image_url,
       n.valid_from, n.valid_to
FROM u LEFT JOIN n ON n.user_id = u.id LEFT JOIN s ON s.user_id = n.user_id AND s.version = n.version
