-- Rows per table and band of delay.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
),
banded AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS delay,
           CASE WHEN delay IS NULL THEN 'unknown'
                WHEN delay < 0 THEN 'ahead'
                WHEN delay < 60_000_000 THEN 'under_1m'
                WHEN delay < 600_000_000 THEN 'under_10m'
                WHEN delay < 3_600_000_000 THEN 'under_1h'
                WHEN delay < 86_400_000_000 THEN 'under_1d'
                ELSE 'day_or_more' END AS band
    FROM events
)
SELECT table_name, band, count(*) AS row_count, count(DISTINCT arrived_at) AS insert_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
       max(delay) AS max_delay_us
FROM banded
GROUP BY table_name, band
