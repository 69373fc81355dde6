-- Rows and inserts per event hour.
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS row_count,
       count(DISTINCT arrived_at) AS insert_count
FROM (FROM error_events UNION ALL FROM late_error_events)
GROUP BY ALL
