-- Accounts per UTC creation day, how many sent a message, nearest-rank p50 and p90 minutes to the first message,
-- and first messages that predate their account.
WITH a AS (SELECT id AS user_id, min(created_at) AS created_at FROM users WHERE id IS NOT NULL GROUP BY id),
f AS (SELECT sender_id AS user_id, min(created_at) AS first_at FROM messages GROUP BY sender_id),
j AS (
  SELECT CAST(timezone('UTC', a.created_at) AS DATE) AS day, f.first_at,
         floor((epoch_us(f.first_at) - epoch_us(a.created_at)) / 60000000) AS delay_minutes
  FROM a LEFT JOIN f ON a.user_id = f.user_id
),
c AS (
  SELECT day, count(*) AS accounts, count(first_at) AS senders,
         count(*) FILTER (WHERE delay_minutes < 0) AS before_signup
  FROM j GROUP BY day
),
r AS (
  SELECT day, delay_minutes, row_number() OVER (PARTITION BY day ORDER BY delay_minutes) AS rk,
         count(*) OVER (PARTITION BY day) AS n
  FROM j WHERE delay_minutes >= 0
),
p AS (
  SELECT day, min(delay_minutes) FILTER (WHERE rk >= ceil(n * 50 / 100)) AS p50_delay_minutes,
         min(delay_minutes) FILTER (WHERE rk >= ceil(n * 90 / 100)) AS p90_delay_minutes
  FROM r GROUP BY day
)
SELECT c.day, c.accounts, c.senders, CAST(p.p50_delay_minutes AS BIGINT) AS p50_delay_minutes,
       CAST(p.p90_delay_minutes AS BIGINT) AS p90_delay_minutes, c.before_signup
FROM c LEFT JOIN p ON c.day = p.day
