-- Page views per category (null included) per tumbling hour.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv')
SELECT category_id, make_timestamp((epoch_s // 3600 * 3600 + 3600) * 1000000) AS window_end, count(*) AS cnt
FROM pv GROUP BY ALL
