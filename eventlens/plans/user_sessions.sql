-- Events of each user, split into visits at pauses of 30 minutes or more.
WITH b AS (SELECT DISTINCT * FROM user_behavior),
g AS (SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER w < 1800 THEN 0 ELSE 1 END AS fresh FROM b
      WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM g)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM s GROUP BY user_id, visit
