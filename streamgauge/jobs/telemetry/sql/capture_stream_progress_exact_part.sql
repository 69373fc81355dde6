-- What the watermarked count has to report about each of its batches.
WITH events AS (
    SELECT *,
           date_trunc('hour', arrived_at) AS batch_hour,
           date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end
    FROM (SELECT *, false AS from_late FROM error_events
          UNION ALL SELECT *, true FROM late_error_events)
),
batches AS (
    SELECT batch_hour, count(*) AS input_rows,
           (row_number() OVER (ORDER BY batch_hour) - 1)::INTEGER AS batch_no,
           max(max(event_time)) OVER (
               ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 10 MINUTE AS close_mark,
           max(max(event_time)) OVER (
               ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 10 MINUTE AS drop_mark
    FROM events
    GROUP BY batch_hour
),
arrivals AS (
    SELECT DISTINCT batch_no AS arrived_in, window_end, (window_end, id) AS key,
           coalesce(window_end <= drop_mark, false) AS dropped
    FROM events JOIN batches USING (batch_hour)
    WHERE event_time IS NOT NULL
),
held AS (
    SELECT *, NOT dropped AND coalesce(window_end > drop_mark, true) AS in_state
    FROM batches LEFT JOIN arrivals ON arrived_in <= batch_no
)
SELECT batch_no, input_rows, date_trunc('millisecond', close_mark) AS watermark,
       count(DISTINCT key) FILTER (in_state AND coalesce(window_end > close_mark, true))
           AS state_keys,
       count(DISTINCT key) FILTER (in_state AND window_end <= close_mark) AS removed_keys,
       count(*) FILTER (dropped AND arrived_in = batch_no) AS dropped_groups
FROM held
GROUP BY ALL
