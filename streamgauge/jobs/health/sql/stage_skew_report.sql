-- Skew and stragglers per stage.
WITH attempts AS (SELECT DISTINCT * FROM task_metrics),
judged AS (
    SELECT *, quantile_disc(run_ms, 0.5) OVER (PARTITION BY run_id, batch_id, stage_no) AS median_ms
    FROM attempts
    WHERE succeeded
)
SELECT run_id, batch_id, stage_no, count(*) AS tasks,
       count(*) FILTER (records_read = 0) AS empty_tasks, max(records_read) AS max_records,
       max(records_read) / nullif(avg(records_read), 0) AS skew, median_ms,
       count(*) FILTER (run_ms > 3 * median_ms) AS stragglers
FROM judged
GROUP BY run_id, batch_id, stage_no, median_ms
