-- One text block per window of the hot-items ranking.
WITH pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM pv),
c AS (SELECT item_id, we, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rk FROM c) WHERE rk <= 5)
SELECT make_timestamp(we * 1000000) AS window_end,
       repeat('=', 42) || chr(10) || 'window end: ' || strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO ' || rk || ': item_id= ' || item_id || ' views= ' || cnt || chr(10), '' ORDER BY rk)
       || repeat('=', 42) || chr(10) || chr(10) AS board
FROM r GROUP BY we
