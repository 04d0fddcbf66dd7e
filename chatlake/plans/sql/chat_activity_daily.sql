-- Messages, distinct senders and deleted messages per conversation and UTC day.
WITH m AS (SELECT DISTINCT * FROM messages)
SELECT conversation_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT id) AS messages,
       count(DISTINCT sender_id) AS senders, count(DISTINCT CASE WHEN coalesce(is_deleted, false) THEN id END) AS deleted
FROM m GROUP BY 1, 2
