-- Number and total value of purchases per hour.
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS purchases, sum(value) AS total
FROM (SELECT DISTINCT * FROM events WHERE event_type = 'purchase' AND ts IS NOT NULL) GROUP BY 1
