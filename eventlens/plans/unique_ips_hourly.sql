-- Distinct client addresses of GET page requests per tumbling hour.
WITH t AS (SELECT string_split(line, ' ') AS tok FROM access_log),
r AS (SELECT tok[1] AS ip, tok[7] AS url, try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') AS ts, tok[6] AS method FROM t WHERE len(tok) >= 7)
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(DISTINCT ip) AS uv
FROM r
WHERE ts IS NOT NULL AND method = 'GET'
  AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
GROUP BY 1
