-- Memberships whose read pointer names no message, or only messages of other conversations.
SELECT c.id AS membership_id, c.conversation_id, c.user_id, c.last_read_message_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = c.last_read_message_id) THEN 'missing_message'
            ELSE 'other_conversation' END AS problem
FROM chat_members c
WHERE c.last_read_message_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = c.last_read_message_id
                  AND m.conversation_id = c.conversation_id)
