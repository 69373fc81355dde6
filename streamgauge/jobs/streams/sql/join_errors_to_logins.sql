-- Timely errors with the timely logins of their id in the hour before.
WITH errors AS (
    FROM error_events
    WHERE id IS NOT NULL AND arrived_at >= event_time
      AND arrived_at < event_time + INTERVAL 10 MINUTE
),
logins AS (
    FROM login_events
    WHERE id IS NOT NULL AND arrived_at >= event_time
      AND arrived_at < event_time + INTERVAL 10 MINUTE
)
SELECT e.id, e.event_time AS error_time, l.event_time AS login_time
FROM errors e
JOIN logins l
  ON l.id = e.id AND l.event_time BETWEEN e.event_time - INTERVAL 1 HOUR AND e.event_time
