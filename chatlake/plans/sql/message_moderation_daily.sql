-- Distinct, edited and deleted messages per conversation and UTC day, with the shares.
SELECT conversation_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT id) AS messages,
       count(DISTINCT CASE WHEN coalesce(is_edited, false) THEN id END) AS edited,
       count(DISTINCT CASE WHEN coalesce(is_deleted, false) THEN id END) AS deleted,
       count(DISTINCT CASE WHEN coalesce(is_edited, false) THEN id END) / count(DISTINCT id) AS edited_share,
       count(DISTINCT CASE WHEN coalesce(is_deleted, false) THEN id END) / count(DISTINCT id) AS deleted_share
FROM messages GROUP BY 1, 2
