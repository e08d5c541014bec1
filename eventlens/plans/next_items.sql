-- Items viewed directly after another one by the same user, less than 30 minutes later; the top 5 of each item.
WITH v AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'pv'),
s AS (SELECT item_id, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w - epoch_s AS gap FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
c AS (SELECT item_id, next_item_id, count(*) AS cnt FROM s WHERE gap < 1800 AND item_id <> next_item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS rank FROM c)
SELECT item_id, rank, next_item_id, cnt FROM r WHERE rank <= 5
