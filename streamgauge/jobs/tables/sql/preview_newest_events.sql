-- The ten newest rows of each event table.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
)
SELECT table_name,
       (row_number() OVER (
           PARTITION BY table_name
           ORDER BY arrived_at DESC, event_time DESC NULLS LAST, id NULLS LAST,
                    event_type NULLS LAST
       ))::INTEGER AS row_no,
       id, event_time, event_type, arrived_at
FROM events
QUALIFY row_no <= 10
