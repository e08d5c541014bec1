-- Page requests refused by all 120 windows under the arrival-order watermark.
WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, string_split(line, ' ') AS tok FROM l),
r AS (SELECT seq, tok[1] AS ip, tok[2] AS ident, try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') AS ts,
             tok[6] AS method, tok[7] AS url FROM t WHERE len(tok) >= 7),
g AS (SELECT *, epoch_ms(ts) AS t FROM r WHERE ts IS NOT NULL),
wm AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm FROM g)
SELECT seq, ip, ident, ts, method, url FROM wm
WHERE method = 'GET'
  AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
  AND wm IS NOT NULL AND NOT (wm < t // 5000 * 5000 + 600000 - 1 + 60000)
