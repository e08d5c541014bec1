-- Three consecutive failures of a user spanning less than 5 s.
WITH l AS (SELECT DISTINCT * FROM login_events),
o AS (SELECT *, coalesce(login_state = 'fail', false) AS f,
             lag(coalesce(login_state = 'fail', false), 1) OVER w AS f1, lag(coalesce(login_state = 'fail', false), 2) OVER w AS f2,
             lag(epoch_s, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       s2 AS first_seq, seq AS last_seq, 'login fail 3 times in 5s' AS warning
FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5
