-- Every click numbered per user, ad and day in +08:00 by (epoch_s, seq) and tagged against a cap of 100.
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT seq, user_id, ad_id, DATE '1970-01-01' + CAST((epoch_s + 28800) // 86400 AS INTEGER) AS day,
             row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS click_no
      FROM c)
SELECT seq, user_id, ad_id, day, click_no,
       CASE WHEN click_no <= 100 THEN 'keep' WHEN click_no = 101 THEN 'warn' ELSE 'drop' END AS tag
FROM n
