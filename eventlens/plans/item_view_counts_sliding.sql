-- Page views per item and 1 hour window sliding by 5 minutes.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM pv)
SELECT item_id, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
