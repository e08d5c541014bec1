-- Distinct bit offsets of page-view users per tumbling hour.
WITH pv AS (
  SELECT epoch_s // 3600 AS h,
         list_reduce(string_split(user_id::VARCHAR, ''), lambda h, c: (h * 61 + ascii(c)) % 536870912, 0::BIGINT) AS o
  FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp((h * 3600 + 3600) * 1000000) AS window_end, count(DISTINCT o) AS uv FROM pv GROUP BY h
