-- Page views per tumbling hour.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp((epoch_s // 3600 * 3600 + 3600) * 1000000) AS window_end, count(*) AS pv FROM pv GROUP BY 1
