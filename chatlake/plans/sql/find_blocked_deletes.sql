-- Constraints forbidding each requested account deletion.
WITH keys AS (SELECT DISTINCT user_id FROM user_changes WHERE op = 'delete' AND user_id IS NOT NULL),
present AS (SELECT user_id FROM keys WHERE user_id IN (SELECT id FROM users WHERE id IS NOT NULL)),
blocks AS (
  SELECT user_id, 'conversation_member_user_id_users_id_fkey' AS constraint_name FROM present
  WHERE user_id IN (SELECT user_id FROM chat_members WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT user_id, 'conversation_member_last_read_message_id_messages_id_fkey' FROM present
  WHERE user_id IN (SELECT m.sender_id FROM messages m JOIN chat_members c ON c.last_read_message_id = m.id)
)
SELECT user_id, constraint_name FROM blocks
