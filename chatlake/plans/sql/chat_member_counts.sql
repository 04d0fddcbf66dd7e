-- Type and number of distinct members of each conversation.
WITH c AS (SELECT DISTINCT id, type FROM chats),
n AS (SELECT conversation_id, count(DISTINCT user_id) AS members FROM chat_members GROUP BY 1)
SELECT c.id AS conversation_id, c.type, coalesce(n.members, 0) AS members
FROM c LEFT JOIN n ON c.id = n.conversation_id
