-- The outcome of each recorded login call by the accounts as they were at its time.
WITH calls AS (
  SELECT seq, any_value(ts) AS ts, any_value(email) AS email, any_value(password) AS password
  FROM api_calls WHERE route = '/api/users/login' GROUP BY seq
),
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
      || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
      || chr(8287) || chr(12288) || chr(65279) AS chars
),
t AS (
  SELECT seq, ts, email, password, trim(password, ws.chars) AS pw_t FROM calls, ws
),
e AS (
  SELECT seq, ts, email, pw_t, list_filter([
    CASE WHEN email IS NULL OR starts_with(email, '.') OR contains(email, '..')
              OR NOT regexp_full_match(email, '[A-Za-z0-9_''+\-.]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9\-]*\.)+[A-Za-z]{2,}')
         THEN 'email: Invalid email' END,
    CASE WHEN password IS NULL THEN 'password: Invalid input: expected string, received undefined' END,
    CASE WHEN password IS NOT NULL
              AND length(regexp_replace(pw_t, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 255
         THEN 'password: password should be less than 255 characters' END,
    CASE WHEN password IS NOT NULL AND NOT (regexp_full_match(pw_t, '[A-Za-z0-9@$!%*?&]{8,}')
              AND regexp_matches(pw_t, '[a-z]') AND regexp_matches(pw_t, '[A-Z]')
              AND regexp_matches(pw_t, '[0-9]') AND regexp_matches(pw_t, '[@$!%*?&]'))
         THEN 'password: Invalid password' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM t
),
u AS (SELECT *, row_number() OVER () AS account FROM (SELECT DISTINCT * FROM users)),
c AS (SELECT DISTINCT change_id, user_id, changed_at, email FROM user_changes WHERE op = 'update' AND list_contains(set_columns, 'email')),
held AS (
  SELECT account, created_at AS since, 0 AS change_id, email FROM u
  UNION ALL SELECT account, changed_at, change_id, c.email FROM u JOIN c ON c.user_id = u.id
),
-- per login and account, the email of the last change that was not later than the call
was AS (
  SELECT e.seq, u.account, u.id, u.password,
         (SELECT h.email FROM held h WHERE h.account = u.account AND (h.change_id = 0 OR h.since <= e.ts)
          ORDER BY h.change_id <> 0 DESC, h.since DESC, h.change_id DESC LIMIT 1) AS email
  FROM e JOIN (SELECT DISTINCT account, email FROM held) k ON k.email = e.email
         JOIN u ON u.account = k.account AND u.created_at <= e.ts
),
found AS (
  SELECT e.seq, count(w.account) AS accounts, any_value(w.id) AS id, min(w.password) AS password
  FROM e LEFT JOIN was w ON w.seq = e.seq AND w.email = e.email GROUP BY e.seq
),
audited AS (
  SELECT e.seq, f.id,
         CASE WHEN len(e.issues) > 0 THEN 'invalid_payload'
              WHEN f.accounts = 0 THEN 'unknown_email'
              WHEN f.accounts > 1 THEN 'several_accounts'
              WHEN f.password IS NULL OR NOT regexp_full_match(f.password, 'sha256\$[^$]+\$[0-9a-f]{64}')
                THEN 'unsupported_hash'
              WHEN sha256(regexp_extract(f.password, '^sha256\$([^$]+)\$', 1) || e.pw_t)
                   <> regexp_extract(f.password, '\$([0-9a-f]{64})$', 1) THEN 'wrong_password'
              ELSE 'success' END AS reason
  FROM e JOIN found f USING (seq)
)
SELECT seq, CASE reason WHEN 'success' THEN 200 WHEN 'unsupported_hash' THEN 500 WHEN 'several_accounts' THEN NULL ELSE 400 END AS status,
       reason, CASE WHEN reason NOT IN ('invalid_payload', 'unknown_email', 'several_accounts') THEN id END AS user_id
FROM audited
