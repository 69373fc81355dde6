WITH errors AS (
    SELECT id, event_time, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           dense_rank() OVER (ORDER BY date_trunc('hour', arrived_at))::INT - 1 AS batch_no
    FROM (FROM error_events UNION ALL FROM late_error_events)
), batches AS (
    SELECT batch_no, count(*) AS input_rows,
           max(max(event_time)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 10 MINUTE AS watermark
    FROM errors GROUP BY batch_no
), seen AS (
    SELECT window_end, min(batch_no) AS first_batch
    FROM errors WHERE event_time IS NOT NULL GROUP BY window_end, id
)
SELECT 'complete' AS output_mode, batch_no, input_rows,
       (SELECT count(*) FROM seen WHERE first_batch <= batch_no) AS state_keys
FROM batches
UNION ALL
SELECT 'append', batch_no, input_rows,
       (SELECT count(*) FROM seen
        WHERE first_batch <= batch_no AND (watermark IS NULL OR window_end > watermark))
FROM batches
