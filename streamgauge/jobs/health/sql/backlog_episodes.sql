-- Stretches of three or more reports that are behind.
WITH reports AS (
    SELECT DISTINCT *,
           coalesce(isfinite(input_rows_per_second) AND isfinite(processed_rows_per_second)
                    AND input_rows_per_second > processed_rows_per_second, false) AS behind
    FROM stream_progress
),
marked AS (
    SELECT *, count(*) FILTER (NOT behind) OVER (PARTITION BY run_id ORDER BY batch_id) AS episode,
           batch_id = max(batch_id) OVER (PARTITION BY run_id) AS is_last
    FROM reports
)
SELECT run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS batches, arg_min(ts, batch_id) AS started_at,
       sum(num_input_rows)::BIGINT AS input_rows, max(batch_duration_ms) AS max_duration_ms,
       bool_or(is_last) AS ongoing
FROM marked
WHERE behind
GROUP BY run_id, episode
HAVING count(*) >= 3
