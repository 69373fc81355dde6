-- Rows and ids per minute in the four tables derived from the base table.
WITH built AS (
    SELECT 'login_events' AS table_name, 'login' AS event_type, id, arrived_at, false AS late
    FROM input_table
    UNION ALL SELECT 'error_events', 'error', id, arrived_at, false FROM input_table
    UNION ALL SELECT 'late_login_events', 'login', id, arrived_at,
                     (epoch_us(arrived_at) // 1000) % 101 > 95 FROM input_table
    UNION ALL SELECT 'late_error_events', 'error', id, arrived_at,
                     epoch_us(arrived_at) % 101 > 95 FROM input_table
)
SELECT table_name,
       date_trunc('minute', if(late, arrived_at - INTERVAL 24 HOUR, arrived_at)) AS event_minute,
       event_type, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM built
GROUP BY ALL
