-- Idle triggers per run.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
marked AS (
    SELECT *, num_input_rows = 0 AS idle,
           count(*) FILTER (num_input_rows <> 0) OVER (PARTITION BY run_id ORDER BY batch_id)
               AS busy_so_far
    FROM reports
),
streaks AS (
    SELECT *, count(*) FILTER (idle) OVER (PARTITION BY run_id, busy_so_far) AS streak FROM marked
)
SELECT run_id, trigger_ms, count(*) AS batches, count(*) FILTER (idle) AS idle_batches,
       idle_batches / batches AS idle_share,
       coalesce(sum(batch_duration_ms) FILTER (idle), 0)::BIGINT AS idle_ms,
       max(streak) AS longest_idle_streak
FROM streaks LEFT JOIN stream_runs USING (run_id)
GROUP BY run_id, trigger_ms
