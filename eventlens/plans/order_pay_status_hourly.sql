-- Created, paid and timed-out orders per hour of creation.
WITH o AS (SELECT DISTINCT * FROM order_events),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
j AS (SELECT c.order_id, c.seq AS create_seq, c.epoch_s AS ct, p.epoch_s AS pt,
             row_number() OVER (PARTITION BY c.seq ORDER BY p.epoch_s, p.seq) AS rn
      FROM c LEFT JOIN p ON p.order_id = c.order_id AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))),
r AS (SELECT *, pt IS NOT NULL AND pt - ct < 900 AS paid FROM j WHERE rn = 1)
SELECT make_timestamp((ct // 3600 * 3600 + 3600) * 1000000) AS window_end, count(*) AS created,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE NOT paid) AS timeout
FROM r GROUP BY 1
