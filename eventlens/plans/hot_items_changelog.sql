-- Changes from the ranking over the first half of the seq range to the ranking over all rows.
WITH cut AS (SELECT (min(seq) + max(seq)) // 2 AS c FROM user_behavior),
pv AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, seq, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM pv),
ca AS (SELECT item_id, we, count(*) AS cnt FROM w GROUP BY ALL),
cb AS (SELECT item_id, we, count(*) AS cnt FROM w WHERE seq <= (SELECT c FROM cut) GROUP BY ALL),
ra AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rk FROM ca) WHERE rk <= 5),
rb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rk FROM cb) WHERE rk <= 5),
added AS (SELECT we, rk, item_id, cnt FROM ra EXCEPT SELECT we, rk, item_id, cnt FROM rb),
removed AS (SELECT we, rk, item_id, cnt FROM rb EXCEPT SELECT we, rk, item_id, cnt FROM ra)
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt, true AS is_add FROM added
UNION ALL
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, item_id, cnt, false AS is_add FROM removed
