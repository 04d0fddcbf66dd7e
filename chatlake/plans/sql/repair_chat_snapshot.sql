-- Distinct rows of each chat table by the first fate that applies to them.
WITH u1 AS (
  SELECT *, coalesce(regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AND length(name) <= 255 AND length(email) <= 255
    AND password IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL, false) AS valid
  FROM (SELECT DISTINCT * FROM users)
),
u2 AS (SELECT *, valid AND row_number() OVER (PARTITION BY id, valid ORDER BY updated_at DESC, name DESC, email DESC, password DESC,
    image_url DESC NULLS LAST, created_at DESC) = 1 AS newest FROM u1),
u3 AS (SELECT *, CASE WHEN newest THEN first_value(id) OVER (PARTITION BY email, newest ORDER BY created_at, id) END AS keeper FROM u2),
c1 AS (
  SELECT *, coalesce(regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AND type IN ('direct', 'group')
    AND (name IS NULL OR length(name) <= 255) AND created_at IS NOT NULL AND updated_at IS NOT NULL, false) AS valid
  FROM (SELECT DISTINCT * FROM chats)
),
c2 AS (SELECT *, valid AND row_number() OVER (PARTITION BY id, valid ORDER BY updated_at DESC, type DESC, name DESC NULLS LAST,
    created_at DESC) = 1 AS kept FROM c1),
m1 AS (
  SELECT *, coalesce(regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND regexp_full_match(conversation_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND regexp_full_match(sender_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AND content IS NOT NULL AND is_edited IS NOT NULL
    AND is_deleted IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL, false) AS valid
  FROM (SELECT DISTINCT * FROM messages)
),
m2 AS (SELECT m1.*, k.keeper, m1.valid AND k.keeper IS NOT NULL AND c.id IS NOT NULL AS linked FROM m1
  LEFT JOIN (SELECT id, keeper FROM u3 WHERE newest) k ON k.id = m1.sender_id
  LEFT JOIN (SELECT id FROM c2 WHERE kept) c ON c.id = m1.conversation_id),
m3 AS (SELECT *, linked AND row_number() OVER (PARTITION BY id, linked ORDER BY updated_at DESC, conversation_id DESC, keeper DESC,
    content DESC, is_edited DESC, is_deleted DESC, created_at DESC) = 1 AS kept FROM m2),
p1 AS (
  SELECT *, coalesce(regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND regexp_full_match(conversation_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND regexp_full_match(user_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND (last_read_message_id IS NULL OR regexp_full_match(last_read_message_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
    AND created_at IS NOT NULL AND updated_at IS NOT NULL, false) AS valid
  FROM (SELECT DISTINCT * FROM chat_members)
),
p2 AS (SELECT p1.*, k.keeper, p1.valid AND k.keeper IS NOT NULL AND c.id IS NOT NULL AS linked FROM p1
  LEFT JOIN (SELECT id, keeper FROM u3 WHERE newest) k ON k.id = p1.user_id
  LEFT JOIN (SELECT id FROM c2 WHERE kept) c ON c.id = p1.conversation_id),
p3 AS (SELECT *, linked AND row_number() OVER (PARTITION BY id, linked ORDER BY updated_at DESC, conversation_id DESC, keeper DESC,
    last_read_message_id DESC NULLS LAST, created_at DESC) = 1 AS newest FROM p2),
p4 AS (SELECT *, newest AND row_number() OVER (PARTITION BY conversation_id, keeper, newest ORDER BY updated_at DESC, id DESC,
    last_read_message_id DESC NULLS LAST, created_at DESC) = 1 AS kept FROM p3)
SELECT table_name, fate, count(*) AS n FROM (
  SELECT 'users' AS table_name, CASE WHEN NOT valid THEN 'invalid' WHEN NOT newest THEN 'duplicate' WHEN keeper <> id THEN 'merged'
    ELSE 'kept' END AS fate FROM u3
  UNION ALL SELECT 'chats', CASE WHEN NOT valid THEN 'invalid' WHEN kept THEN 'kept' ELSE 'duplicate' END FROM c2
  UNION ALL SELECT 'messages', CASE WHEN NOT valid THEN 'invalid' WHEN NOT linked THEN 'orphan' WHEN kept THEN 'kept' ELSE 'duplicate' END FROM m3
  UNION ALL SELECT 'chat_members', CASE WHEN NOT valid THEN 'invalid' WHEN NOT linked THEN 'orphan' WHEN kept THEN 'kept' ELSE 'duplicate' END FROM p4
) GROUP BY ALL
