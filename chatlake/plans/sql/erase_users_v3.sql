-- Outcome of each requested account deletion under cascading v3 keys, with what it removes.
WITH keys AS (SELECT DISTINCT user_id FROM user_changes WHERE op = 'delete' AND user_id IS NOT NULL),
present AS (SELECT user_id FROM keys WHERE user_id IN (SELECT id FROM users WHERE id IS NOT NULL)),
conv AS (SELECT k.user_id, c.id FROM present k JOIN chats_v3 c ON c.user1_id = k.user_id OR c.user2_id = k.user_id),
msgs AS (
  SELECT cv.user_id, m.id FROM conv cv JOIN messages_v3 m ON m.conversation_id = cv.id
  UNION SELECT k.user_id, m.id FROM present k JOIN messages_v3 m ON m.sender_id = k.user_id
)
SELECT k.user_id, CASE WHEN p.user_id IS NULL THEN 'absent' ELSE 'deleted' END AS outcome,
       CASE WHEN p.user_id IS NULL THEN 0 ELSE (SELECT count(*) FROM conv WHERE conv.user_id = k.user_id) END
         AS conversations_removed,
       CASE WHEN p.user_id IS NULL THEN 0 ELSE (SELECT count(DISTINCT id) FROM msgs WHERE msgs.user_id = k.user_id) END
         AS messages_removed
FROM keys k LEFT JOIN present p ON k.user_id = p.user_id
