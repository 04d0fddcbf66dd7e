-- Every member's conversations, newest first, with the last visible message and the unread count.
WITH m AS (SELECT DISTINCT * FROM messages),
mem AS (
  SELECT conversation_id, user_id, arg_max_null(last_read_message_id, (updated_at, id)) AS ptr
  FROM chat_members GROUP BY conversation_id, user_id
),
p AS (
  SELECT mem.conversation_id, mem.user_id,
         (SELECT min((x.created_at, x.id)) FROM m x WHERE x.id = mem.ptr AND x.conversation_id = mem.conversation_id) AS pos
  FROM mem
),
r AS (
  SELECT p.conversation_id, p.user_id,
         (SELECT count(*) FROM m WHERE m.conversation_id = p.conversation_id AND NOT coalesce(m.is_deleted, false)
            AND m.sender_id <> p.user_id AND (p.pos IS NULL OR (m.created_at, m.id) > p.pos)) AS unread
  FROM p
),
l AS (
  SELECT * FROM m WHERE NOT coalesce(is_deleted, false)
  QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST,
                             sender_id DESC NULLS LAST, content DESC NULLS LAST) = 1
),
c AS (
  SELECT * FROM chats QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, type DESC NULLS LAST,
                                                 name DESC NULLS LAST) = 1
)
SELECT r.user_id, row_number() OVER (PARTITION BY r.user_id ORDER BY l.created_at DESC NULLS LAST, r.conversation_id) AS position,
       r.conversation_id, c.type AS conversation_type, c.name AS conversation_name, l.id AS last_message_id,
       l.sender_id AS last_sender_id, l.content AS last_content, l.created_at AS last_message_at, r.unread
FROM r LEFT JOIN l USING (conversation_id) LEFT JOIN c ON c.id = r.conversation_id
