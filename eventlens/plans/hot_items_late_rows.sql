-- Page views refused by all 12 windows under the arrival-order watermark (delay 0, lateness 0).
WITH ev AS (SELECT DISTINCT * FROM user_behavior),
wm AS (SELECT *, max(epoch_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM ev)
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM wm
WHERE behavior = 'pv' AND wm IS NOT NULL
  AND NOT (wm < (epoch_s // 300 * 300 + 3600) * 1000 - 1)
