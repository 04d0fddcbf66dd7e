-- Every failed email and password rule per login call, in rule order.
WITH calls AS (
  SELECT seq, any_value(email) AS email, any_value(password) AS password
  FROM api_calls WHERE route = '/api/users/login' GROUP BY seq
),
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
      || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
      || chr(8287) || chr(12288) || chr(65279) AS chars
),
t AS (
  SELECT seq, email, password, trim(password, ws.chars) AS pw_t FROM calls, ws
),
e AS (
  SELECT seq, list_filter([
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
)
SELECT seq, len(issues) = 0 AS valid,
       CASE WHEN len(issues) > 0 THEN array_to_string(issues, chr(10)) END AS errors
FROM e
