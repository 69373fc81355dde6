-- All logins and errors per minute and id.
WITH events AS (
    SELECT 'login_events' AS table_name, 'login' AS kind, * FROM login_events
    UNION ALL SELECT 'late_login_events', 'login', * FROM late_login_events
    UNION ALL SELECT 'error_events', 'error', * FROM error_events
    UNION ALL SELECT 'late_error_events', 'error', * FROM late_error_events
)
SELECT kind, date_trunc('minute', event_time) AS start, id, count(*) AS count,
       event_time::DATE AS event_date
FROM events
WHERE event_time IS NOT NULL
GROUP BY ALL
