-- Top 5 items per 1 hour window sliding by 5 minutes, from the readable raw lines of the 'behavior' feed.
WITH f AS (SELECT seq, string_split(line, ',') AS f FROM (SELECT DISTINCT seq, line FROM feed_lines WHERE feed = 'behavior')),
v AS (SELECT f[4] AS behavior,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
             CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS epoch_s
      FROM f WHERE len(f) >= 5),
p AS (SELECT item_id, (epoch_s - ((epoch_s % 300) + 300) % 300) AS pane FROM v
      WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        AND epoch_s BETWEEN -9223372033254 AND 9223372033254),
w AS (SELECT item_id, unnest(generate_series(pane + 300, pane + 3600, 300)) AS we FROM p),
c AS (SELECT item_id, we, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt FROM r WHERE rk <= 5
