-- Errors per minute.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
)
SELECT start, count(*) AS row_count FROM errors GROUP BY start
