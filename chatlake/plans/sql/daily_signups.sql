-- Registration outcomes per UTC day of the call.
WITH calls AS (
  SELECT seq, any_value(ts) AS ts, any_value(name) AS name, any_value(email) AS email, any_value(password) AS password
  FROM api_calls WHERE route = '/api/users/register' GROUP BY seq
),
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
      || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
      || chr(8287) || chr(12288) || chr(65279) AS chars
),
t AS (
  SELECT seq, ts, name, email, password, trim(name, ws.chars) AS name_t, trim(password, ws.chars) AS pw_t
  FROM calls, ws
),
l AS (
  SELECT *,
    length(regexp_replace(name_t, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS name_len,
    length(regexp_replace(pw_t, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS pw_len
  FROM t
),
e AS (
  SELECT seq, ts, email, name_t, list_filter([
    CASE WHEN name IS NULL THEN 'name: Invalid input: expected string, received undefined'
         WHEN name_len < 1 THEN 'name: name is required'
         WHEN name_len > 255 THEN 'name: name should be less than 255 characters' END,
    CASE WHEN email IS NULL OR starts_with(email, '.') OR contains(email, '..')
              OR NOT regexp_full_match(email, '[A-Za-z0-9_''+\-.]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9\-]*\.)+[A-Za-z]{2,}')
         THEN 'email: Invalid email' END,
    CASE WHEN password IS NULL THEN 'password: Invalid input: expected string, received undefined' END,
    CASE WHEN password IS NOT NULL AND pw_len > 255 THEN 'password: password should be less than 255 characters' END,
    CASE WHEN password IS NOT NULL AND NOT (regexp_full_match(pw_t, '[A-Za-z0-9@$!%*?&]{8,}')
              AND regexp_matches(pw_t, '[a-z]') AND regexp_matches(pw_t, '[A-Z]')
              AND regexp_matches(pw_t, '[0-9]') AND regexp_matches(pw_t, '[@$!%*?&]'))
         THEN 'password: Invalid password' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM l
),
decided AS (
  SELECT seq, ts, email, len(issues) = 0 AS valid, length(email) > 255 AS too_long FROM e
),
firsts AS (
  SELECT email, min(seq) AS first_seq FROM decided WHERE valid AND NOT too_long GROUP BY email
),
stored AS (SELECT DISTINCT email FROM users WHERE email IS NOT NULL),
outcome AS (
  SELECT d.seq, d.ts,
         CASE WHEN NOT d.valid THEN 400 WHEN d.too_long THEN 500
              WHEN s.email IS NOT NULL OR d.seq <> f.first_seq THEN 409 ELSE 201 END AS status
  FROM decided d LEFT JOIN stored s ON d.email = s.email LEFT JOIN firsts f ON d.email = f.email
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE status = 201) AS accepted, count(*) FILTER (WHERE status = 400) AS invalid,
       count(*) FILTER (WHERE status = 409) AS taken, count(*) FILTER (WHERE status = 500) AS failed
FROM outcome GROUP BY 1
