-- The keys held after each arrival minute, counted afresh for each minute.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
),
keys AS (
    SELECT start, date_trunc('minute', min(arrived_at)) AS first_seen FROM errors GROUP BY start, id
),
minutes AS (
    SELECT date_trunc('minute', arrived_at) AS arrival_minute,
           max(max(event_time)) OVER (ORDER BY arrival_minute) - INTERVAL 10 MINUTE AS watermark
    FROM errors
    GROUP BY arrival_minute
)
SELECT arrival_minute, count(*) FILTER (first_seen = arrival_minute) AS new_keys,
       count(*) AS complete_keys,
       count(*) FILTER (epoch_us(start) + 60_000_000 > epoch_us(watermark)) AS append_keys,
       watermark
FROM minutes JOIN keys ON first_seen <= arrival_minute
GROUP BY arrival_minute, watermark
