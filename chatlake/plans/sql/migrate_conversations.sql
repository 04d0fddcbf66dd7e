-- v3 conversations rewritten as unnamed direct v4 conversations.
SELECT id, 'direct' AS type, CAST(NULL AS VARCHAR) AS name, created_at, updated_at FROM chats_v3
