-- The ids with at least one in 200 of their table's rows.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
),
minutes AS (
    SELECT table_name, id, date_trunc('minute', event_time) AS start, count(*) AS n
    FROM events
    GROUP BY ALL
)
SELECT table_name, id, sum(n)::BIGINT AS row_count,
       sum(n) / sum(sum(n)) OVER (PARTITION BY table_name) AS share,
       first(start ORDER BY n DESC, start) FILTER (start IS NOT NULL) AS peak_start,
       max(n) FILTER (start IS NOT NULL) AS peak_rows
FROM minutes
GROUP BY table_name, id
QUALIFY 200 * sum(n) >= sum(sum(n)) OVER (PARTITION BY table_name)
