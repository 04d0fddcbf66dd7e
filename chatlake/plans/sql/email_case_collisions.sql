-- Stored emails that share their lower-cased form with another stored email.
WITH e AS (SELECT DISTINCT email, lower(email) AS folded FROM users WHERE email IS NOT NULL),
g AS (SELECT folded, count(*) AS variants FROM e GROUP BY folded HAVING count(*) >= 2)
SELECT e.email, e.folded, g.variants FROM e JOIN g USING (folded)
