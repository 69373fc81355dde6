WITH errors AS (
    SELECT * FROM error_events UNION ALL SELECT * FROM late_error_events
)
SELECT date_trunc('minute', event_time) AS start,
       id,
       count(*) FILTER (arrived_at < (SELECT date_trunc('hour', max(arrived_at)) FROM errors))
           AS carried_count,
       count(*) AS count
FROM errors
WHERE event_time IS NOT NULL
GROUP BY 1, 2
