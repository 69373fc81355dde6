-- Rows per source table, verdict and date.
WITH events AS (
    SELECT 'login_events' AS table_name, 'login' AS kind, * FROM login_events
    UNION ALL SELECT 'late_login_events', 'login', * FROM late_login_events
    UNION ALL SELECT 'error_events', 'error', * FROM error_events
    UNION ALL SELECT 'late_error_events', 'error', * FROM late_error_events
),
typed AS (
    SELECT *,
           translate(trim(event_type, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cleaned
    FROM events
)
SELECT table_name AS source_table,
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN id IS NULL THEN 'no_id'
            WHEN cleaned IS DISTINCT FROM kind THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       event_time::DATE AS event_date, count(*) AS row_count
FROM typed
GROUP BY ALL
