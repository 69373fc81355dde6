-- Task totals per run.
WITH attempts AS (SELECT DISTINCT * FROM task_metrics)
SELECT run_id, count(*) AS tasks, count(*) FILTER (NOT succeeded) AS failed_tasks,
       sum(run_ms)::BIGINT AS task_ms, coalesce(sum(a.shuffle_bytes), 0)::BIGINT AS shuffle_bytes,
       coalesce(sum(a.spill_bytes), 0)::BIGINT AS spill_bytes,
       count(DISTINCT batch_id) FILTER (a.spill_bytes > 0) AS spilling_batches,
       sum(gc_ms) / nullif(sum(run_ms) FILTER (gc_ms IS NOT NULL), 0) AS gc_share
FROM attempts a
GROUP BY run_id
