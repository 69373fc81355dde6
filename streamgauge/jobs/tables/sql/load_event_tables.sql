-- The stored rows per arrival hour; only the newest hour is left to the second load.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
),
hours AS (
    SELECT table_name, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS row_count,
           count(DISTINCT id) AS id_count, max(event_time) AS max_event_time
    FROM events
    GROUP BY ALL
)
SELECT table_name, arrival_hour,
       if(arrival_hour = max(arrival_hour) OVER (PARTITION BY table_name), 2, 1) AS run_no,
       row_count, id_count, max_event_time
FROM hours
