-- Lines per feed and parse outcome ('ok', 'short_line', 'bad_number', 'unknown_feed').
WITH l AS (SELECT DISTINCT seq, feed, line FROM feed_lines),
t AS (SELECT seq, feed, string_split(line, ',') AS f FROM l),
n AS (SELECT seq, feed, f,
             regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AS n1,
             regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AS n2_long,
             regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS n3_int,
             regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS n4_long,
             regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AS n5_long
      FROM t),
o AS (SELECT feed, CASE
        WHEN feed = 'behavior' THEN CASE WHEN len(f) < 5 THEN 'short_line' WHEN NOT (n1 AND n2_long AND n3_int AND n5_long) THEN 'bad_number' ELSE 'ok' END
        WHEN feed = 'ad_click' THEN CASE WHEN len(f) < 5 THEN 'short_line' WHEN NOT (n1 AND n2_long AND n5_long) THEN 'bad_number' ELSE 'ok' END
        WHEN feed = 'login' THEN CASE WHEN len(f) < 4 THEN 'short_line' WHEN NOT (n1 AND n4_long) THEN 'bad_number' ELSE 'ok' END
        WHEN feed = 'order' THEN CASE WHEN len(f) < 4 THEN 'short_line' WHEN NOT (n1 AND n4_long) THEN 'bad_number' ELSE 'ok' END
        ELSE 'unknown_feed' END AS outcome
      FROM n)
SELECT feed, outcome, count(*) AS lines FROM o GROUP BY ALL
