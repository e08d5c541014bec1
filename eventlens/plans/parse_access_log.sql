-- Web-server lines parsed into requests, one row per seq, with an error code for unreadable lines.
WITH l AS (SELECT DISTINCT seq, line FROM access_log),
t AS (SELECT seq, string_split(line, ' ') AS tok FROM l),
p AS (SELECT seq, tok, try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') AS ts,
             CASE WHEN len(tok) < 7 THEN 'short_line'
                  WHEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') IS NULL THEN 'bad_time' END AS error
      FROM t)
SELECT seq,
       CASE WHEN error IS NULL THEN tok[1] END AS ip,
       CASE WHEN error IS NULL THEN tok[2] END AS ident,
       CASE WHEN error IS NULL THEN ts END AS ts,
       CASE WHEN error IS NULL THEN tok[6] END AS method,
       CASE WHEN error IS NULL THEN tok[7] END AS url,
       error
FROM p
