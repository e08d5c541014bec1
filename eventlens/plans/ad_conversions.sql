-- Clicks per ad under the daily cap, and purchases whose user's latest such click was on it less than a day before.
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS no
      FROM c),
k AS (SELECT * FROM n WHERE no <= 100),
b AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT b.seq, b.user_id, b.epoch_s, arg_max(k.ad_id, (k.epoch_s, k.seq)) AS ad_id, max(k.epoch_s) AS clicked
      FROM b JOIN k ON k.user_id = b.user_id AND k.epoch_s <= b.epoch_s GROUP BY ALL),
v AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
      FROM p WHERE epoch_s - clicked < 86400 GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM k LEFT JOIN v USING (ad_id) GROUP BY ad_id
