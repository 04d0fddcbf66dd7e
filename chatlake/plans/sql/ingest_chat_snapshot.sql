-- Rows read, distinct rows, quarantined and kept rows per current chat table.
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read, count(*) AS distinct_rows,
         count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE NOT bad) AS kept
  FROM (SELECT DISTINCT *, (id IS NULL OR name IS NULL OR email IS NULL OR password IS NULL OR created_at IS NULL OR updated_at IS NULL OR coalesce(length(name) > 255, false) OR coalesce(length(email) > 255, false) OR coalesce((id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false)) AS bad FROM users)
UNION ALL
SELECT 'chats' AS table_name, (SELECT count(*) FROM chats) AS rows_read, count(*) AS distinct_rows,
         count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE NOT bad) AS kept
  FROM (SELECT DISTINCT *, (id IS NULL OR type IS NULL OR created_at IS NULL OR updated_at IS NULL OR coalesce(length(name) > 255, false) OR coalesce((type IS NOT NULL AND type NOT IN ('direct', 'group')), false) OR coalesce((id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false)) AS bad FROM chats)
UNION ALL
SELECT 'chat_members' AS table_name, (SELECT count(*) FROM chat_members) AS rows_read, count(*) AS distinct_rows,
         count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE NOT bad) AS kept
  FROM (SELECT DISTINCT *, (id IS NULL OR conversation_id IS NULL OR user_id IS NULL OR created_at IS NULL OR updated_at IS NULL OR coalesce((id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false) OR coalesce((conversation_id IS NOT NULL AND NOT regexp_full_match(conversation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false) OR coalesce((user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false) OR coalesce((last_read_message_id IS NOT NULL AND NOT regexp_full_match(last_read_message_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false)) AS bad FROM chat_members)
UNION ALL
SELECT 'messages' AS table_name, (SELECT count(*) FROM messages) AS rows_read, count(*) AS distinct_rows,
         count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE NOT bad) AS kept
  FROM (SELECT DISTINCT *, (id IS NULL OR conversation_id IS NULL OR sender_id IS NULL OR content IS NULL OR is_edited IS NULL OR is_deleted IS NULL OR created_at IS NULL OR updated_at IS NULL OR coalesce((id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false) OR coalesce((conversation_id IS NOT NULL AND NOT regexp_full_match(conversation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false) OR coalesce((sender_id IS NOT NULL AND NOT regexp_full_match(sender_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')), false)) AS bad FROM messages)
