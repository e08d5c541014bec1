-- Top 3 page urls per 10 minute window sliding by 5 seconds, after late-row handling.
WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, string_split(line, ' ') AS tok FROM l),
r AS (SELECT seq, tok[6] AS method, tok[7] AS url, epoch_ms(try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S')) AS t
      FROM t WHERE len(tok) >= 7),
g AS (SELECT * FROM r WHERE t IS NOT NULL),
wm AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm FROM g),
pages AS (SELECT * FROM wm WHERE method = 'GET'
          AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))),
w AS (SELECT url, wm, unnest(generate_series(t // 5000 * 5000 + 5000, t // 5000 * 5000 + 600000, 5000)) AS we FROM pages),
c AS (SELECT url, we, count(*) AS cnt FROM w WHERE wm IS NULL OR wm < we - 1 + 60000 GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(we * 1000) AS window_end, rk::INTEGER AS rank, url, cnt FROM k WHERE rk <= 3
