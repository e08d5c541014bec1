-- Distinct users per UTC day at each behaviour step, and the share of viewers who bought.
WITH u AS (
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, user_id,
         max(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) AS pv, max(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END) AS cart,
         max(CASE WHEN behavior = 'fav' THEN 1 ELSE 0 END) AS fav, max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) AS buy
  FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2)
SELECT day, sum(pv)::BIGINT AS users_pv, sum(cart)::BIGINT AS users_cart, sum(fav)::BIGINT AS users_fav,
       sum(buy)::BIGINT AS users_buy, sum(pv * buy)::BIGINT AS viewers_who_bought,
       CASE WHEN sum(pv) > 0 THEN sum(pv * buy) / sum(pv) END AS buy_rate
FROM u GROUP BY day
