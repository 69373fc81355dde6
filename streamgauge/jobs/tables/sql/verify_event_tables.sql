-- How full and how fresh each event table is, an empty one too.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
),
expected(table_name) AS (
    VALUES ('input_table'), ('login_events'), ('error_events'),
           ('late_login_events'), ('late_error_events')
)
SELECT table_name, count(arrived_at) AS row_count,
       count(arrived_at) - count(id) AS null_ids,
       count(arrived_at) - count(event_time) AS null_times,
       count(DISTINCT id) AS id_count, count(DISTINCT arrived_at) AS insert_count,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       max(arrived_at) AS last_arrival
FROM expected LEFT JOIN events USING (table_name)
GROUP BY table_name
