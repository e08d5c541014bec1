-- Failure bursts as a per-user state machine over rows in (epoch_s, seq) order: a failure opens a burst with a
-- deadline 2 s later; a non-failure by the deadline cancels it; the first row past the deadline closes it, and a
-- closed (or, at the end, still open) burst with at least 2 failures alerts.
WITH RECURSIVE l AS (SELECT DISTINCT * FROM login_events),
r AS (SELECT user_id, epoch_s AS t, seq, coalesce(login_state = 'fail', false) AS f,
             row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS rn FROM l),
s AS (
  SELECT user_id, rn, f AS is_open,
         CASE WHEN f THEN t END AS first_t, CASE WHEN f THEN seq END AS first_seq, CASE WHEN f THEN t END AS last_t,
         CASE WHEN f THEN t + 2 END AS deadline, CASE WHEN f THEN 1 ELSE 0 END AS cnt,
         NULL::BIGINT AS e_first_t, NULL::BIGINT AS e_first_seq, NULL::BIGINT AS e_last_t, NULL::BIGINT AS e_cnt
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.user_id, r.rn, r.f,
         CASE WHEN s.is_open AND r.t <= s.deadline AND r.f THEN s.first_t WHEN r.f THEN r.t END,
         CASE WHEN s.is_open AND r.t <= s.deadline AND r.f THEN s.first_seq WHEN r.f THEN r.seq END,
         CASE WHEN r.f THEN r.t END,
         CASE WHEN s.is_open AND r.t <= s.deadline AND r.f THEN s.deadline WHEN r.f THEN r.t + 2 END,
         CASE WHEN s.is_open AND r.t <= s.deadline AND r.f THEN s.cnt + 1 WHEN r.f THEN 1 ELSE 0 END,
         CASE WHEN s.is_open AND r.t > s.deadline AND s.cnt >= 2 THEN s.first_t END,
         CASE WHEN s.is_open AND r.t > s.deadline AND s.cnt >= 2 THEN s.first_seq END,
         CASE WHEN s.is_open AND r.t > s.deadline AND s.cnt >= 2 THEN s.last_t END,
         CASE WHEN s.is_open AND r.t > s.deadline AND s.cnt >= 2 THEN s.cnt END
  FROM s JOIN r ON r.user_id = s.user_id AND r.rn = s.rn + 1
),
last_rows AS (SELECT user_id, max(rn) AS rn FROM r GROUP BY user_id),
bursts AS (
  SELECT user_id, e_first_t AS first_t, e_first_seq AS first_seq, e_last_t AS last_t, e_cnt AS fails FROM s WHERE e_cnt IS NOT NULL
  UNION ALL
  SELECT s.user_id, s.first_t, s.first_seq, s.last_t, s.cnt FROM s JOIN last_rows USING (user_id, rn) WHERE s.is_open AND s.cnt >= 2
)
SELECT user_id, make_timestamp(first_t * 1000000) AS first_fail_ts, first_seq, make_timestamp(last_t * 1000000) AS last_fail_ts,
       fails::BIGINT AS fails, 'login fail in 2s for' || fails || 'times' AS warning
FROM bursts
