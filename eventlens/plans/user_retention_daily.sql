-- Users by first day seen and number of days until an event of theirs.
WITH d AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, new_users, count(*) AS active_users
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY ALL
