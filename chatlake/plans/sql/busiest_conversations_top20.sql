-- The twenty conversations with the most distinct messages and their share of all messages.
WITH per AS (SELECT conversation_id, count(DISTINCT id) AS messages FROM messages GROUP BY 1),
total AS (SELECT count(DISTINCT id) AS t FROM messages)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, conversation_id) AS INTEGER) AS rank, conversation_id, messages,
       messages / total.t AS share
FROM per, total
ORDER BY messages DESC, conversation_id
LIMIT 20
