WITH choices(output_mode, window_minutes, delay_minutes) AS (
    VALUES ('complete', 60, 10), ('append', 5, 60), ('update', 15, 1)
), errors AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('hour', arrived_at)) AS batch
    FROM (SELECT * FROM error_events UNION ALL SELECT * FROM late_error_events)
), batches AS (
    SELECT batch,
           max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
               AS front,
           max(max(event_time)) OVER () AS final_front,
           max(batch) OVER () AS final_batch
    FROM errors
    GROUP BY batch
), placed AS (
    SELECT *,
           time_bucket(to_minutes(window_minutes), event_time) AS window_start,
           window_start + to_minutes(window_minutes) AS window_end,
           greatest(front - to_minutes(delay_minutes), to_timestamp(0)) AS watermark
    FROM errors JOIN batches USING (batch), choices
    WHERE event_time IS NOT NULL
), emitted AS (
    SELECT output_mode, window_minutes, delay_minutes, window_start, id,
           count(*) AS kept_rows,
           CASE output_mode
               WHEN 'complete' THEN max(final_batch) - min(batch) + 1
               WHEN 'update' THEN count(DISTINCT batch)
               ELSE 1
           END AS emissions
    FROM placed
    WHERE (output_mode = 'complete' OR window_end > watermark)
      AND (output_mode <> 'append' OR window_end <= final_front - to_minutes(delay_minutes))
    GROUP BY 1, 2, 3, 4, 5
)
SELECT output_mode, window_minutes, delay_minutes, window_start,
       count(*) AS group_count,
       sum(kept_rows)::BIGINT AS counted_rows,
       sum(emissions)::BIGINT AS emitted_rows
FROM emitted
GROUP BY ALL
