-- Raw 'login' feed lines split on commas into typed fields, one row per seq, with an error code.
WITH l AS (SELECT DISTINCT seq, line FROM feed_lines WHERE feed = 'login'),
t AS (SELECT seq, string_split(line, ',') AS f FROM l),
v AS (SELECT seq, len(f) < 4 AS short,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
             f[2] AS ip,
             f[3] AS login_state,
             CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS epoch_s
      FROM t),
e AS (SELECT *, CASE WHEN short THEN 'short_line' WHEN user_id IS NULL OR epoch_s IS NULL THEN 'bad_number' END AS error FROM v)
SELECT seq, CASE WHEN error IS NULL THEN user_id END AS user_id,
       CASE WHEN error IS NULL THEN ip END AS ip,
       CASE WHEN error IS NULL THEN login_state END AS login_state,
       CASE WHEN error IS NULL AND abs(epoch_s) <= 9223372036854 THEN make_timestamp(epoch_s * 1000000) END AS ts, error
FROM e
