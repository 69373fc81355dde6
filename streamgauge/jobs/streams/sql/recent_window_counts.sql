-- The last day's logins per minute and id.
WITH logins AS (FROM login_events UNION ALL FROM late_login_events)
SELECT date_trunc('minute', event_time) AS start, id, count(*) AS count
FROM logins
WHERE event_time > (SELECT max(arrived_at) FROM logins) - INTERVAL 24 HOUR
GROUP BY ALL
