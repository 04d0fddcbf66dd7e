-- Schema-v3 rows whose foreign key names a missing user or conversation.
SELECT DISTINCT * FROM (
  SELECT 'conversations_user1_id_users_id_fkey' AS constraint_name, id AS child_id, user1_id AS missing_key
  FROM chats_v3 WHERE user1_id IS NOT NULL AND user1_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'conversations_user2_id_users_id_fkey', id, user2_id
  FROM chats_v3 WHERE user2_id IS NOT NULL AND user2_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'messages_conversationId_conversations_id_fkey', id, conversation_id
  FROM messages_v3 WHERE conversation_id IS NOT NULL AND conversation_id NOT IN (SELECT id FROM chats_v3 WHERE id IS NOT NULL)
  UNION ALL SELECT 'messages_senderId_users_id_fkey', id, sender_id
  FROM messages_v3 WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
)
