-- Key values held by two or more rows under each primary key and unique constraint.
SELECT 'users_pkey' AS constraint_name, id AS key_value, count(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'users_email_unique', email, count(*) FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT 'conversations_pkey', id, count(*) FROM chats WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'conversation_member_pkey', id, count(*) FROM chat_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'unique_member_per_conversation', conversation_id || ',' || user_id, count(*) FROM chat_members
            WHERE conversation_id IS NOT NULL AND user_id IS NOT NULL GROUP BY conversation_id, user_id HAVING count(*) > 1
  UNION ALL SELECT 'messages_pkey', id, count(*) FROM messages WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
