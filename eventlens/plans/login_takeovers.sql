-- Successes after at least 3 failures in a row, each row at most 2 s after the one before it.
WITH l AS (SELECT DISTINCT * FROM login_events),
o AS (SELECT *, coalesce(lag(login_state) OVER w = 'fail' AND epoch_s - lag(epoch_s) OVER w <= 2, false) AS linked FROM l
      WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
g AS (SELECT *, sum(CASE WHEN linked THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS series FROM o),
s AS (SELECT *, min(epoch_s) OVER (PARTITION BY user_id, series) AS first_s,
             count(*) OVER (PARTITION BY user_id, series) - 1 AS fails FROM g)
SELECT user_id, seq AS success_seq, make_timestamp(epoch_s * 1000000) AS success_ts, ip,
       make_timestamp(first_s * 1000000) AS first_fail_ts, fails
FROM s WHERE linked AND login_state = 'success' AND fails >= 3
