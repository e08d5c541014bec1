-- Non-uninstall marketing actions per channel, behaviour and 1 hour window sliding by 5 seconds.
WITH ev AS (SELECT DISTINCT * FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT channel, behavior, unnest(generate_series(epoch_ms // 5000 * 5000 + 5000, epoch_ms // 5000 * 5000 + 3600000, 5000)) AS we FROM ev)
SELECT channel, behavior, make_timestamp(we * 1000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
