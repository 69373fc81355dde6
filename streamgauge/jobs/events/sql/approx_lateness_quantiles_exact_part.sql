-- Rows with a delay per table and arrival hour.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
)
SELECT table_name, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS row_count
FROM events
WHERE event_time IS NOT NULL
GROUP BY ALL
