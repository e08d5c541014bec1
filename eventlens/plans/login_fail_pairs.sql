-- A failure right after another failure of the user (event-time order), at most 2 s apart.
WITH l AS (SELECT DISTINCT * FROM login_events),
o AS (SELECT *, coalesce(login_state = 'fail', false) AS f,
             lag(coalesce(login_state = 'fail', false)) OVER w AS pf, lag(epoch_s) OVER w AS pt, lag(seq) OVER w AS ps
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(pt * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       ps AS first_seq, seq AS last_seq, 'login fail two times in 2s' AS warning
FROM o WHERE f AND pf AND epoch_s - pt <= 2
