-- Top 3 ads by kept clicks per province and sliding window.
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS click_no FROM c),
w AS (SELECT province, ad_id, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we
      FROM n WHERE click_no <= 100 AND province IS NOT NULL),
k AS (SELECT province, ad_id, we, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we, province ORDER BY cnt DESC, ad_id) AS rk FROM k)
SELECT make_timestamp(we * 1000000) AS window_end, province, rk::INTEGER AS rank, ad_id, cnt FROM r WHERE rk <= 3
