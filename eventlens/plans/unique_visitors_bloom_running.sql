-- Running distinct bit offsets per hour at each page view setting a clear bit, in seq order.
WITH pv AS (
  SELECT DISTINCT epoch_s // 3600 AS h, user_id, seq,
         list_reduce(string_split(user_id::VARCHAR, ''), lambda h, c: (h * 61 + ascii(c)) % 536870912, 0::BIGINT) AS o
  FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT h, o, arg_min(user_id, seq) AS user_id, min(seq) AS seq FROM pv GROUP BY 1, 2)
SELECT make_timestamp((h * 3600 + 3600) * 1000000) AS window_end, user_id, seq,
       row_number() OVER (PARTITION BY h ORDER BY seq) AS uv
FROM firsts
