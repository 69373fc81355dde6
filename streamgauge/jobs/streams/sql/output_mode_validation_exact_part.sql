-- Which definitions run in which mode, and the size of their results.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
),
keys AS (
    SELECT DISTINCT start, id,
           start + INTERVAL 11 MINUTE <= max(event_time) OVER () AS closed
    FROM errors
)
SELECT 'passthrough' AS definition, 'append' AS output_mode, true AS accepted,
       count(*) AS result_rows
FROM (FROM error_events UNION ALL FROM late_error_events)
UNION ALL SELECT 'passthrough', 'complete', false, NULL
UNION ALL SELECT 'count', 'append', false, NULL
UNION ALL SELECT 'count', 'complete', true, count(*) FROM keys
UNION ALL SELECT 'watermarked_count', 'append', true, count(*) FROM keys WHERE closed
UNION ALL SELECT 'watermarked_count', 'complete', true, count(*) FROM keys
