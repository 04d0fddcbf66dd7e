-- Ordered v3 user pairs held by two or more conversations.
SELECT user1_id, user2_id, count(*) AS n FROM chats_v3 GROUP BY user1_id, user2_id HAVING count(*) > 1
