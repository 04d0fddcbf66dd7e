-- Visible messages from others after each member's read pointer.
WITH m AS (SELECT DISTINCT * FROM messages),
mem AS (
  SELECT conversation_id, user_id, arg_max_null(last_read_message_id, (updated_at, id)) AS ptr
  FROM chat_members GROUP BY conversation_id, user_id
),
p AS (
  SELECT mem.conversation_id, mem.user_id,
         (SELECT min((x.created_at, x.id)) FROM m x WHERE x.id = mem.ptr AND x.conversation_id = mem.conversation_id) AS pos
  FROM mem
)
SELECT p.conversation_id, p.user_id,
       (SELECT count(*) FROM m WHERE m.conversation_id = p.conversation_id AND NOT coalesce(m.is_deleted, false)
          AND m.sender_id <> p.user_id AND (p.pos IS NULL OR (m.created_at, m.id) > p.pos)) AS unread
FROM p
