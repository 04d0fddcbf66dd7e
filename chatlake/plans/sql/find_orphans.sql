-- Child rows whose foreign key names a missing parent, per foreign key of the current schema.
SELECT DISTINCT * FROM (
  SELECT 'messages_conversationId_conversations_id_fkey' AS constraint_name, m.id AS child_id, m.conversation_id AS missing_key
  FROM messages m WHERE m.conversation_id IS NOT NULL AND m.conversation_id NOT IN (SELECT id FROM chats WHERE id IS NOT NULL)
  UNION ALL SELECT 'messages_senderId_users_id_fkey', m.id, m.sender_id FROM messages m
  WHERE m.sender_id IS NOT NULL AND m.sender_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'conversation_member_conversation_id_conversations_id_fkey', c.id, c.conversation_id FROM chat_members c
  WHERE c.conversation_id IS NOT NULL AND c.conversation_id NOT IN (SELECT id FROM chats WHERE id IS NOT NULL)
  UNION ALL SELECT 'conversation_member_user_id_users_id_fkey', c.id, c.user_id FROM chat_members c
  WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'conversation_member_last_read_message_id_messages_id_fkey', c.id, c.last_read_message_id FROM chat_members c
  WHERE c.last_read_message_id IS NOT NULL AND c.last_read_message_id NOT IN (SELECT id FROM messages WHERE id IS NOT NULL)
)
