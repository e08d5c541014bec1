-- Events per behaviour value as delivered, per sliding window.
WITH ev AS (SELECT DISTINCT * FROM user_behavior),
w AS (SELECT behavior, unnest(generate_series(epoch_s // 300 * 300 + 300, epoch_s // 300 * 300 + 3600, 300)) AS we FROM ev)
SELECT behavior, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY ALL
