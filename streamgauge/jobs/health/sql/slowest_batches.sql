-- Each query's three slowest batches.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
phases AS (
    FROM (SELECT run_id, batch_id, unnest(map_keys(duration_ms)) AS phase,
                 unnest(map_values(duration_ms)) AS ms
          FROM reports)
    WHERE phase <> 'triggerExecution' AND ms IS NOT NULL
),
longest_phases AS (
    SELECT run_id, batch_id, first(phase ORDER BY ms DESC, phase) AS main_phase
    FROM phases
    GROUP BY ALL
),
longest_tasks AS (
    SELECT run_id, batch_id, first(task_id ORDER BY run_ms DESC, task_id) AS slowest_task_id,
           max(run_ms) AS slowest_task_ms
    FROM task_metrics
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (
           PARTITION BY query_id ORDER BY batch_duration_ms DESC, run_id, batch_id
       ))::INTEGER AS place,
       run_id, batch_id, batch_duration_ms, main_phase, slowest_task_id, slowest_task_ms
FROM reports
LEFT JOIN longest_phases USING (run_id, batch_id)
LEFT JOIN longest_tasks USING (run_id, batch_id)
QUALIFY place <= 3
