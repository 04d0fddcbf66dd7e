-- v3 messages rewritten as v4 messages, neither edited nor deleted.
SELECT id, conversation_id, sender_id, content, false AS is_edited, false AS is_deleted, created_at, updated_at
FROM messages_v3
