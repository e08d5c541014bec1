-- Raw 'ad_click' feed lines split on commas into typed fields, one row per seq, with an error code.
WITH l AS (SELECT DISTINCT seq, line FROM feed_lines WHERE feed = 'ad_click'),
t AS (SELECT seq, string_split(line, ',') AS f FROM l),
v AS (SELECT seq, len(f) < 5 AS short,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ad_id,
             f[3] AS province,
             f[4] AS city,
             CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS epoch_s
      FROM t),
e AS (SELECT *, CASE WHEN short THEN 'short_line' WHEN user_id IS NULL OR ad_id IS NULL OR epoch_s IS NULL THEN 'bad_number' END AS error FROM v)
SELECT seq, CASE WHEN error IS NULL THEN user_id END AS user_id,
       CASE WHEN error IS NULL THEN ad_id END AS ad_id,
       CASE WHEN error IS NULL THEN province END AS province,
       CASE WHEN error IS NULL THEN city END AS city,
       CASE WHEN error IS NULL AND abs(epoch_s) <= 9223372036854 THEN make_timestamp(epoch_s * 1000000) END AS ts, error
FROM e
