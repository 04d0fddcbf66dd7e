-- Client ips sending at least 1% of all requests that carry an ip, with their counts.
WITH c AS (SELECT ip, count(*) AS n_estimate FROM requests WHERE ip IS NOT NULL GROUP BY ip),
t AS (SELECT count(*) AS total FROM requests WHERE ip IS NOT NULL)
SELECT ip, n_estimate FROM c, t WHERE n_estimate >= 0.01 * total
