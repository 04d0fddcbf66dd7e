-- Rows written per v4 table by the v3 to v4 migration.
SELECT 'users' AS table_name, count(*) AS rows_written FROM users
UNION ALL SELECT 'conversations', count(*) FROM chats_v3
UNION ALL SELECT 'messages', count(*) FROM messages_v3
UNION ALL SELECT 'conversation_member', coalesce(sum(CASE WHEN user1_id = user2_id THEN 1 ELSE 2 END), 0) FROM chats_v3
