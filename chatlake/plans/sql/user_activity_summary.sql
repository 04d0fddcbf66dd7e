-- Messages sent, conversations joined and last message time of each account.
WITH m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT sender_id, count(DISTINCT id) AS messages_sent, max(created_at) AS last_message_at FROM m GROUP BY 1),
j AS (SELECT user_id, count(DISTINCT conversation_id) AS chats_joined FROM chat_members GROUP BY 1),
u AS (SELECT DISTINCT id FROM users WHERE id IS NOT NULL)
SELECT u.id AS user_id, coalesce(s.messages_sent, 0) AS messages_sent, coalesce(j.chats_joined, 0) AS chats_joined,
       s.last_message_at
FROM u LEFT JOIN s ON u.id = s.sender_id LEFT JOIN j ON u.id = j.user_id
