-- The outcome and reason the service gives each recorded login call.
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
acct AS (
  SELECT email, arg_min(id, id) AS id, arg_min_null(password, id) AS password, count(DISTINCT id) AS accounts
  FROM users WHERE email IS NOT NULL GROUP BY email
),
audited AS (
  SELECT e.seq, e.ts, e.email, a.id AS acct_id, coalesce(a.accounts > 1, false) AS shared_email,
         CASE WHEN len(e.issues) > 0 THEN 'invalid_payload'
              WHEN a.email IS NULL THEN 'unknown_email'
              WHEN a.password IS NULL OR NOT regexp_full_match(a.password, 'sha256\$[^$]+\$[0-9a-f]{64}')
                THEN 'unsupported_hash'
              WHEN sha256(regexp_extract(a.password, '^sha256\$([^$]+)\$', 1) || e.pw_t)
                   <> regexp_extract(a.password, '\$([0-9a-f]{64})$', 1) THEN 'wrong_password'
              ELSE 'success' END AS reason
  FROM e LEFT JOIN acct a ON e.email = a.email
)
SELECT seq, CASE reason WHEN 'invalid_payload' THEN 400 WHEN 'unsupported_hash' THEN 500 WHEN 'success' THEN 200 ELSE 400 END AS status,
       CASE reason WHEN 'invalid_payload' THEN 'Validation Failed' WHEN 'unsupported_hash' THEN 'Internal server error'
              WHEN 'success' THEN 'Login Successful' ELSE 'Invalid email or password' END AS message,
       reason, CASE WHEN reason = 'success' THEN acct_id END AS user_id
FROM audited
