-- Pays of orders with no create anywhere in the feed.
WITH o AS (SELECT DISTINCT * FROM order_events)
SELECT order_id, seq, make_timestamp(epoch_s * 1000000) AS pay_ts, tx_id FROM o
WHERE event_type = 'pay' AND order_id NOT IN (SELECT order_id FROM o WHERE event_type = 'create')
