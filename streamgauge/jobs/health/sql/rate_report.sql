-- Work and mean rates per run.
WITH reports AS (
    SELECT DISTINCT *,
           coalesce(isfinite(input_rows_per_second) AND isfinite(processed_rows_per_second)
                    AND input_rows_per_second > processed_rows_per_second, false) AS behind
    FROM stream_progress
)
SELECT run_id, count(*) AS batches, sum(num_input_rows)::BIGINT AS input_rows,
       sum(batch_duration_ms)::BIGINT AS busy_ms,
       1000 * sum(num_input_rows) / nullif(busy_ms, 0) AS overall_rate,
       avg(input_rows_per_second) FILTER (isfinite(input_rows_per_second)) AS mean_input_rate,
       avg(processed_rows_per_second) FILTER (isfinite(processed_rows_per_second))
           AS mean_processing_rate,
       count(*) FILTER (behind) AS behind_batches
FROM reports
GROUP BY run_id
