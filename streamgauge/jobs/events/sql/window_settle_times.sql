-- Exact percentiles of how long after its window's end each error arrived.
WITH errors AS (
    SELECT *, date_trunc('minute', event_time) AS start
    FROM (FROM error_events UNION ALL FROM late_error_events)
    WHERE event_time IS NOT NULL
),
waits AS (
    SELECT start, count(*) AS n,
           list_sort(list(epoch_us(arrived_at) - epoch_us(start) - 60_000_000)) AS sorted
    FROM errors
    GROUP BY start
)
SELECT start, n AS row_count, sorted[(50 * n + 99) // 100] AS p50_wait_us,
       sorted[(99 * n + 99) // 100] AS p99_wait_us, sorted[n] AS max_wait_us,
       len([us FOR us IN sorted IF us <= 600_000_000]) / n AS share_in_10m
FROM waits
