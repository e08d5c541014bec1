-- Three consecutive failures from one address spanning less than 5 s, with the distinct users among them.
WITH l AS (SELECT DISTINCT * FROM login_events WHERE ip IS NOT NULL),
o AS (SELECT *, coalesce(login_state = 'fail', false) AS f,
             lag(coalesce(login_state = 'fail', false), 1) OVER w AS f1, lag(coalesce(login_state = 'fail', false), 2) OVER w AS f2,
             lag(epoch_s, 2) OVER w AS t2, lag(seq, 2) OVER w AS s2,
             lag(user_id, 1) OVER w AS u1, lag(user_id, 2) OVER w AS u2
      FROM l WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, seq))
SELECT ip, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       s2 AS first_seq, seq AS last_seq, len(list_distinct([user_id, u1, u2]))::BIGINT AS users
FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5
