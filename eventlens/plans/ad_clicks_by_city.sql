-- Kept clicks per province, city and sliding window.
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS click_no FROM c),
w AS (SELECT province, city, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM n WHERE click_no <= 100)
SELECT province, city, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
