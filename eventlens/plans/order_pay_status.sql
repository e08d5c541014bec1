-- Each create with the first later pay of its order (by epoch_s, seq); paid when under 900 s later.
WITH o AS (SELECT DISTINCT * FROM order_events),
c AS (SELECT * FROM o WHERE event_type = 'create'),
p AS (SELECT * FROM o WHERE event_type = 'pay'),
j AS (SELECT c.order_id, c.seq AS create_seq, c.epoch_s AS ct, p.epoch_s AS pt, p.tx_id,
             row_number() OVER (PARTITION BY c.seq ORDER BY p.epoch_s, p.seq) AS rn
      FROM c LEFT JOIN p ON p.order_id = c.order_id AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))),
r AS (SELECT *, pt IS NOT NULL AND pt - ct < 900 AS paid FROM j WHERE rn = 1)
SELECT order_id, create_seq, make_timestamp(ct * 1000000) AS create_ts,
       CASE WHEN paid THEN 'paid' ELSE 'timeout' END AS result,
       CASE WHEN paid THEN make_timestamp(pt * 1000000) END AS pay_ts,
       CASE WHEN paid THEN tx_id END AS tx_id
FROM r
