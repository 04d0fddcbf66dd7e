-- Every account after all its updates, each column from the last one that lists it.
WITH u AS (SELECT DISTINCT * FROM users),
c AS (SELECT DISTINCT * FROM user_changes WHERE op = 'update'),
l AS (
  SELECT user_id, count(DISTINCT change_id) AS changes,
         max({'at': changed_at, 'by': change_id, 'v': name}) FILTER (WHERE list_contains(set_columns, 'name')) AS n,
         max({'at': changed_at, 'by': change_id, 'v': email}) FILTER (WHERE list_contains(set_columns, 'email')) AS e,
         max({'at': changed_at, 'by': change_id, 'v': image_url}) FILTER (WHERE list_contains(set_columns, 'image_url')) AS i
  FROM c GROUP BY user_id
)
SELECT u.id, CASE WHEN n IS NULL THEN u.name ELSE n.v END AS name, CASE WHEN e IS NULL THEN u.email ELSE e.v END AS email,
       CASE WHEN i IS NULL THEN u.image_url ELSE i.v END AS image_url, u.created_at, coalesce(l.changes, 0) AS changes
FROM u LEFT JOIN l ON l.user_id = u.id
