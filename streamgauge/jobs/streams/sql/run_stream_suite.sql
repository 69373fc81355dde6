-- Input, result and state of the five streams.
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
           max(max(event_time)) OVER (
               ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 10 MINUTE AS drop_mark,
           max(max(event_time)) OVER () - INTERVAL 10 MINUTE AS final_mark
    FROM events
    GROUP BY batch_hour
),
fates AS (
    SELECT *,
           coalesce(window_end <= drop_mark, false) AS dropped,
           window_end <= final_mark AS closed
    FROM events JOIN batches USING (batch_hour)
    WHERE event_time IS NOT NULL
),
base AS (
    SELECT count(*) AS total, count(event_time) AS timed,
           count(DISTINCT (date_trunc('minute', event_time), id))
               FILTER (event_time IS NOT NULL) AS keys
    FROM input_table
)
SELECT 'plain' AS stream_name, total AS input_rows, total AS result_rows, total AS counted_rows,
       0::BIGINT AS state_keys
FROM base
UNION ALL SELECT 'timed', total, total, total, 0 FROM base
UNION ALL SELECT 'complete', total, keys, timed, keys FROM base
UNION ALL
SELECT 'union_complete', (SELECT count(*) FROM events), count(DISTINCT (window_start, id)),
       count(*), count(DISTINCT (window_start, id))
FROM fates
UNION ALL
SELECT 'union_append', (SELECT count(*) FROM events),
       count(DISTINCT (window_start, id)) FILTER (closed AND NOT dropped),
       count(*) FILTER (closed AND NOT dropped),
       count(DISTINCT (window_start, id)) FILTER (NOT closed)
FROM fates
