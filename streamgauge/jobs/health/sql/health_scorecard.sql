-- Five warning flags per run.
WITH reports AS (
    SELECT DISTINCT *, list_sum([op.num_rows_total FOR op IN state_operators])::BIGINT AS state_rows
    FROM stream_progress
),
steps AS (
    SELECT *, state_rows - lag(state_rows IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY batch_id)
               AS step,
           list_max([op.num_rows_dropped_by_watermark FOR op IN state_operators]) AS most_dropped
    FROM reports
),
flags AS (
    SELECT run_id, r.query_name, count(batch_id) AS batches,
           count(*) FILTER (step > 0) >= 10 AND count(*) FILTER (step < 0) = 0 AS state_growing,
           2 * count(*) FILTER (num_input_rows = 0) > batches AS mostly_idle,
           10 * count(*) FILTER (batch_duration_ms > trigger_ms) > batches AS overrunning,
           count(*) FILTER (most_dropped > 0) > 0 AS dropping,
           run_id IN (SELECT run_id FROM task_metrics WHERE spill_bytes > 0) AS spilling
    FROM stream_runs r LEFT JOIN steps USING (run_id)
    GROUP BY run_id, r.query_name
)
SELECT *, state_growing::INTEGER + mostly_idle::INTEGER + overrunning::INTEGER + dropping::INTEGER
           + spilling::INTEGER AS problems
FROM flags
