-- Logins and errors per minute and tier.
WITH events AS (
    SELECT 'login_events' AS table_name, 'login' AS kind, * FROM login_events
    UNION ALL SELECT 'late_login_events', 'login', * FROM late_login_events
    UNION ALL SELECT 'error_events', 'error', * FROM error_events
    UNION ALL SELECT 'late_error_events', 'error', * FROM late_error_events
),
tiers AS (
    SELECT id,
           translate(trim(tier, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cleaned
    FROM accounts
)
SELECT date_trunc('minute', event_time) AS start, coalesce(nullif(cleaned, ''), 'unknown') AS tier,
       count(*) FILTER (kind = 'login') AS logins, count(*) FILTER (kind = 'error') AS errors,
       count(*) FILTER (kind = 'error') / count(*) AS error_share
FROM events LEFT JOIN tiers USING (id)
WHERE event_time IS NOT NULL
GROUP BY ALL
