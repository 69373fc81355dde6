-- Closed windows when only on-time rows move the watermark.
WITH events AS (
    SELECT *,
           date_trunc('hour', arrived_at) AS batch_hour,
           date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end
    FROM (SELECT *, false AS from_late FROM error_events
          UNION ALL SELECT *, true FROM late_error_events)
),
batches AS (
    SELECT batch_hour,
           max(max(event_time) FILTER (NOT from_late)) OVER (
               ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 10 MINUTE AS drop_mark,
           max(max(event_time) FILTER (NOT from_late)) OVER () - INTERVAL 10 MINUTE AS final_mark
    FROM events
    GROUP BY batch_hour
),
fates AS (
    SELECT *,
           coalesce(window_end <= drop_mark, false) AS dropped,
           window_end <= final_mark AS closed
    FROM events JOIN batches USING (batch_hour)
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, id, count(*) AS count
FROM fates
WHERE closed AND NOT dropped
GROUP BY ALL
