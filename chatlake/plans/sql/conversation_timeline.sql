-- Visible messages with their display position within the conversation.
WITH m AS (SELECT DISTINCT * FROM messages),
v AS (SELECT * FROM m WHERE NOT coalesce(is_deleted, false))
SELECT conversation_id, id AS message_id,
       row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, id, sender_id, content NULLS FIRST,
                          is_edited NULLS FIRST, is_deleted NULLS FIRST, updated_at) AS position,
       sender_id, content, created_at, is_edited
FROM v
