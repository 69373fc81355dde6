-- Logins per minute and id, which no setting may change.
SELECT date_trunc('minute', event_time) AS start, id, count(*) AS count_default,
       count(*) AS count_disk
FROM login_events
WHERE event_time IS NOT NULL
GROUP BY ALL
