-- Every distinct NOT NULL, length, enum and UUID-form violation in the current chat tables.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM users WHERE id IS NULL
  UNION ALL SELECT 'users' AS table_name, id AS row_id, 'name' AS column_name, 'not_null' AS rule FROM users WHERE name IS NULL
  UNION ALL SELECT 'users' AS table_name, id AS row_id, 'email' AS column_name, 'not_null' AS rule FROM users WHERE email IS NULL
  UNION ALL SELECT 'users' AS table_name, id AS row_id, 'password' AS column_name, 'not_null' AS rule FROM users WHERE password IS NULL
  UNION ALL SELECT 'users' AS table_name, id AS row_id, 'created_at' AS column_name, 'not_null' AS rule FROM users WHERE created_at IS NULL
  UNION ALL SELECT 'users' AS table_name, id AS row_id, 'updated_at' AS column_name, 'not_null' AS rule FROM users WHERE updated_at IS NULL
  UNION ALL SELECT 'chats' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM chats WHERE id IS NULL
  UNION ALL SELECT 'chats' AS table_name, id AS row_id, 'type' AS column_name, 'not_null' AS rule FROM chats WHERE type IS NULL
  UNION ALL SELECT 'chats' AS table_name, id AS row_id, 'created_at' AS column_name, 'not_null' AS rule FROM chats WHERE created_at IS NULL
  UNION ALL SELECT 'chats' AS table_name, id AS row_id, 'updated_at' AS column_name, 'not_null' AS rule FROM chats WHERE updated_at IS NULL
  UNION ALL SELECT 'chat_members' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM chat_members WHERE id IS NULL
  UNION ALL SELECT 'chat_members' AS table_name, id AS row_id, 'conversation_id' AS column_name, 'not_null' AS rule FROM chat_members WHERE conversation_id IS NULL
  UNION ALL SELECT 'chat_members' AS table_name, id AS row_id, 'user_id' AS column_name, 'not_null' AS rule FROM chat_members WHERE user_id IS NULL
  UNION ALL SELECT 'chat_members' AS table_name, id AS row_id, 'created_at' AS column_name, 'not_null' AS rule FROM chat_members WHERE created_at IS NULL
  UNION ALL SELECT 'chat_members' AS table_name, id AS row_id, 'updated_at' AS column_name, 'not_null' AS rule FROM chat_members WHERE updated_at IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'id' AS column_name, 'not_null' AS rule FROM messages WHERE id IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'conversation_id' AS column_name, 'not_null' AS rule FROM messages WHERE conversation_id IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'sender_id' AS column_name, 'not_null' AS rule FROM messages WHERE sender_id IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'content' AS column_name, 'not_null' AS rule FROM messages WHERE content IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'is_edited' AS column_name, 'not_null' AS rule FROM messages WHERE is_edited IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'is_deleted' AS column_name, 'not_null' AS rule FROM messages WHERE is_deleted IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'created_at' AS column_name, 'not_null' AS rule FROM messages WHERE created_at IS NULL
  UNION ALL SELECT 'messages' AS table_name, id AS row_id, 'updated_at' AS column_name, 'not_null' AS rule FROM messages WHERE updated_at IS NULL
  UNION ALL SELECT 'users', id, 'name', 'too_long' FROM users WHERE length(name) > 255
  UNION ALL SELECT 'users', id, 'email', 'too_long' FROM users WHERE length(email) > 255
  UNION ALL SELECT 'chats', id, 'name', 'too_long' FROM chats WHERE length(name) > 255
  UNION ALL SELECT 'chats', id, 'type', 'bad_enum' FROM chats WHERE type IS NOT NULL AND type NOT IN ('direct', 'group')
  UNION ALL SELECT 'users', id, 'id', 'bad_uuid' FROM users WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'chats', id, 'id', 'bad_uuid' FROM chats WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'chat_members', id, 'id', 'bad_uuid' FROM chat_members WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'chat_members', id, 'conversation_id', 'bad_uuid' FROM chat_members WHERE conversation_id IS NOT NULL AND NOT regexp_full_match(conversation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'chat_members', id, 'user_id', 'bad_uuid' FROM chat_members WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'chat_members', id, 'last_read_message_id', 'bad_uuid' FROM chat_members WHERE last_read_message_id IS NOT NULL AND NOT regexp_full_match(last_read_message_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'messages', id, 'id', 'bad_uuid' FROM messages WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'messages', id, 'conversation_id', 'bad_uuid' FROM messages WHERE conversation_id IS NOT NULL AND NOT regexp_full_match(conversation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  UNION ALL SELECT 'messages', id, 'sender_id', 'bad_uuid' FROM messages WHERE sender_id IS NOT NULL AND NOT regexp_full_match(sender_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
)
