-- Each figure per day from its own feed, on all days with an event in any feed.
WITH alerts AS (WITH l AS (SELECT DISTINCT * FROM login_events),
o AS (SELECT *, coalesce(login_state = 'fail', false) AS f,
             lag(coalesce(login_state = 'fail', false), 1) OVER w AS f1, lag(coalesce(login_state = 'fail', false), 2) OVER w AS f2,
             lag(epoch_s, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       s2 AS first_seq, seq AS last_seq, 'login fail 3 times in 5s' AS warning
FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5),
status AS (WITH o AS (SELECT DISTINCT * FROM order_events),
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
FROM r),
tags AS (WITH c AS (SELECT DISTINCT * FROM ad_clicks),
n AS (SELECT seq, user_id, ad_id, DATE '1970-01-01' + CAST((epoch_s + 28800) // 86400 AS INTEGER) AS day,
             row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS click_no
      FROM c)
SELECT seq, user_id, ad_id, day, click_no,
       CASE WHEN click_no <= 100 THEN 'keep' WHEN click_no = 101 THEN 'warn' ELSE 'drop' END AS tag
FROM n),
x AS (
  SELECT epoch_s // 86400 AS d, behavior = 'pv' AS views, behavior = 'buy' AS buys, CASE WHEN behavior = 'pv' THEN user_id END AS visitor,
         false AS installs, false AS ad_clicks, false AS login_alerts, false AS paid, false AS timeout
  FROM (SELECT DISTINCT * FROM user_behavior)
  UNION ALL SELECT epoch_ms // 86400000, false, false, NULL, behavior = 'INSTALL', false, false, false, false
  FROM (SELECT DISTINCT * FROM marketing_events)
  UNION ALL SELECT epoch_s // 86400, false, false, NULL, false, tag = 'keep', false, false, false
  FROM (SELECT DISTINCT * FROM ad_clicks) JOIN tags USING (seq)
  UNION ALL SELECT epoch_s // 86400, false, false, NULL, false, false, false, false, false FROM login_events
  UNION ALL SELECT epoch_s // 86400, false, false, NULL, false, false, false, false, false FROM order_events
  UNION ALL SELECT epoch_us(last_fail_ts) // 86400000000, false, false, NULL, false, false, true, false, false FROM alerts
  UNION ALL SELECT epoch_us(create_ts) // 86400000000, false, false, NULL, false, false, false, result = 'paid', result = 'timeout' FROM status)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, count(*) FILTER (views) AS views, count(DISTINCT visitor) AS visitors,
       count(*) FILTER (buys) AS buys, count(*) FILTER (installs) AS installs, count(*) FILTER (ad_clicks) AS ad_clicks,
       count(*) FILTER (login_alerts) AS login_alerts, count(*) FILTER (paid) AS paid, count(*) FILTER (timeout) AS timeout
FROM x GROUP BY d
