-- All errors per minute and id.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
)
SELECT start AS window_start, start + INTERVAL 1 MINUTE AS window_end, id, count(*) AS count
FROM errors
GROUP BY ALL
