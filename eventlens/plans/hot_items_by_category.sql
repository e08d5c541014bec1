-- Top 5 items per category and sliding window.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, item_id, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM pv),
c AS (SELECT category_id, item_id, we, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we, category_id ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, category_id, rk::INTEGER AS rank, item_id, cnt FROM r WHERE rk <= 5
