-- Late rows, and groups hit or left open, per watermark delay.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
),
fronts AS (
    SELECT arrived_at, max(max(event_time)) OVER () AS newest,
           max(max(event_time)) OVER (
               ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM errors
    GROUP BY arrived_at
),
delays AS (SELECT unnest([1, 5, 10, 60, 720, 1500]) AS delay_minutes),
judged AS (
    SELECT delay_minutes, start, id,
           start + to_minutes(1 + delay_minutes) <= front AS late,
           start + to_minutes(1 + delay_minutes) > newest AS still_open
    FROM delays LEFT JOIN (errors JOIN fronts USING (arrived_at)) ON true
)
SELECT delay_minutes, count(*) FILTER (late) AS late_rows,
       late_rows / nullif(count(start), 0) AS late_share,
       count(DISTINCT (start, id)) FILTER (late) AS groups_hit,
       count(DISTINCT (start, id)) FILTER (still_open) AS open_groups
FROM judged
GROUP BY delay_minutes
