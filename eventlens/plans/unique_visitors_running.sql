-- Running distinct users per hour at each first page view of a user, in seq order.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT epoch_s // 3600 AS h, user_id, min(seq) AS seq FROM pv GROUP BY 1, 2)
SELECT make_timestamp((h * 3600 + 3600) * 1000000) AS window_end, user_id, seq,
       row_number() OVER (PARTITION BY h ORDER BY seq) AS uv
FROM firsts
