WITH compared AS (
    SELECT *,
           quantile_disc(run_ms, 0.5) OVER stage AS median_ms,
           sum(records_read) OVER stage AS stage_records,
           count(records_read) OVER stage AS measured_tasks
    FROM (SELECT DISTINCT * FROM task_metrics WHERE succeeded)
    WINDOW stage AS (PARTITION BY run_id, batch_id, stage_no)
)
SELECT node_id,
       CASE WHEN records_read * measured_tasks > 2 * stage_records THEN 'skew'
            WHEN spill_bytes > 0 THEN 'spill'
            WHEN gc_ms * 4 > run_ms THEN 'garbage_collection'
            ELSE 'machine' END AS cause,
       count(*) AS stragglers,
       count(DISTINCT run_id) AS runs,
       sum(run_ms - median_ms)::BIGINT AS lost_ms
FROM compared
WHERE run_ms > 3 * median_ms
GROUP BY node_id, cause
