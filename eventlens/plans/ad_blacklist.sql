-- One warning per user, ad and day at the 101st click.
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT *, DATE '1970-01-01' + CAST((epoch_s + 28800) // 86400 AS INTEGER) AS day,
             row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS click_no
      FROM c)
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS ts, 'click over100times' AS warning
FROM n WHERE click_no = 101
