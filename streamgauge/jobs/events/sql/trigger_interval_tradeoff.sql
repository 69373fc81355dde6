-- Idle triggers, largest batch and mean wait per table and trigger interval.
WITH events AS (
    SELECT 'input_table' AS table_name, id, event_time, NULL::VARCHAR AS event_type, arrived_at
    FROM input_table
    UNION ALL BY NAME SELECT 'login_events' AS table_name, * FROM login_events
    UNION ALL BY NAME SELECT 'error_events' AS table_name, * FROM error_events
    UNION ALL BY NAME SELECT 'late_login_events' AS table_name, * FROM late_login_events
    UNION ALL BY NAME SELECT 'late_error_events' AS table_name, * FROM late_error_events
),
options AS (
    SELECT table_name, epoch_us(arrived_at) AS us, unnest([1, 5, 30, 60, 300]) AS interval_s
    FROM events
),
slots AS (
    SELECT table_name, interval_s, us // (interval_s * 1_000_000) AS slot, count(*) AS n,
           sum(interval_s * 1_000_000 - us % (interval_s * 1_000_000)) AS wait_us
    FROM options
    GROUP BY ALL
)
SELECT table_name, interval_s, max(slot) - min(slot) + 1 AS triggers,
       triggers - count(*) AS idle_triggers, idle_triggers / triggers AS idle_share,
       max(n) AS max_rows, sum(wait_us) / sum(n) / 1e6 AS mean_wait_s
FROM slots
GROUP BY table_name, interval_s
