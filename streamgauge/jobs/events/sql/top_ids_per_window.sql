-- The three ids with the most errors in each minute.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
)
SELECT start, (row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, id))::INTEGER AS place,
       id, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY start) AS share
FROM errors
WHERE id IS NOT NULL
GROUP BY start, id
QUALIFY place <= 3
