-- Decided errors without a timely login of their id in the hour before.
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
SELECT id, event_time, arrived_at
FROM errors e
WHERE event_time + INTERVAL 11 MINUTE < (SELECT max(event_time) FROM errors)
  AND event_time + INTERVAL 11 MINUTE < (SELECT max(event_time) FROM logins)
  AND NOT EXISTS (
      FROM logins l
      WHERE l.id = e.id AND l.event_time BETWEEN e.event_time - INTERVAL 1 HOUR AND e.event_time
  )
