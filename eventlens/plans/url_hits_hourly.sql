-- GET page requests per url and tumbling hour.
WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, string_split(line, ' ') AS tok FROM l),
r AS (SELECT tok[7] AS url, try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') AS ts, tok[6] AS method FROM t WHERE len(tok) >= 7)
SELECT url, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS cnt
FROM r
WHERE ts IS NOT NULL AND method = 'GET'
  AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
GROUP BY ALL
