-- The channel of each user's first install, and the purchases made from then on.
WITH i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) AS n
                          FROM marketing_events WHERE behavior = 'INSTALL') WHERE n = 1),
b AS (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'buy'),
u AS (SELECT i.user_id, i.channel, count(b.seq) AS n FROM i LEFT JOIN b ON b.user_id = i.user_id AND b.epoch_s * 1000 >= i.epoch_ms
      GROUP BY ALL)
SELECT channel, count(*) AS users, count(*) FILTER (n > 0) AS buyers, CAST(sum(n) AS BIGINT) AS purchases FROM u GROUP BY channel
