WITH readings AS (
    SELECT DISTINCT node_id, metric, sampled_at, reading FROM node_metrics WHERE isfinite(reading)
), machine_load AS (
    SELECT node_id,
           avg(reading) FILTER (metric = 'cpu_pct') AS mean_cpu,
           avg((reading >= 80)::INT) FILTER (metric = 'cpu_pct') > 0.5 AS busy,
           max(reading) FILTER (metric = 'heap_used_bytes') AS peak_heap
    FROM readings GROUP BY node_id
), machines AS (
    SELECT node_role, instance_type, count(*) AS nodes, avg(mean_cpu) AS mean_cpu,
           count(*) FILTER (busy) AS short_of_cpu,
           max(peak_heap / nullif(memory_bytes, 0)) AS peak_heap_share,
           count(*) FILTER (peak_heap / nullif(memory_bytes, 0) >= 0.8) AS short_of_memory
    FROM cluster_nodes LEFT JOIN machine_load USING (node_id)
    GROUP BY node_role, instance_type
), work AS (
    SELECT node_role, instance_type, count(*) AS tasks,
           count(*) FILTER (NOT succeeded) / count(*) AS failed_share,
           count(*) FILTER (spill_bytes > 0) / count(*) AS spilling_share,
           sum(gc_ms) / nullif(sum(run_ms) FILTER (gc_ms IS NOT NULL), 0) AS gc_share
    FROM (SELECT DISTINCT * FROM task_metrics) JOIN cluster_nodes USING (node_id)
    GROUP BY node_role, instance_type
)
SELECT machines.*, coalesce(tasks, 0) AS tasks, failed_share, spilling_share, gc_share
FROM machines
LEFT JOIN work ON machines.node_role = work.node_role
              AND machines.instance_type IS NOT DISTINCT FROM work.instance_type
