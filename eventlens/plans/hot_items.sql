-- Top 5 items by page views per 1 hour window sliding by 5 minutes.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM pv),
c AS (SELECT item_id, we, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt FROM r WHERE rk <= 5
