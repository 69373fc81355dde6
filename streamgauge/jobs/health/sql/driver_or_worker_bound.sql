-- The busy roles per cluster and hour.
WITH readings AS (SELECT DISTINCT * FROM node_metrics WHERE isfinite(reading)),
hours AS (
    SELECT cluster_id, date_trunc('hour', sampled_at) AS hour_start,
           avg(reading) FILTER (node_role = 'driver') AS driver_cpu,
           avg(reading) FILTER (node_role = 'worker') AS worker_cpu,
           avg((reading >= 80)::INTEGER) FILTER (node_role = 'driver') > 0.5 AS driver_busy,
           avg((reading >= 80)::INTEGER) FILTER (node_role = 'worker') > 0.5 AS workers_busy
    FROM readings JOIN cluster_nodes USING (node_id)
    WHERE metric = 'cpu_pct' AND node_role IN ('driver', 'worker')
    GROUP BY ALL
)
SELECT cluster_id, hour_start, driver_cpu, worker_cpu,
       CASE WHEN driver_busy AND workers_busy THEN 'both' WHEN driver_busy THEN 'driver'
            WHEN workers_busy THEN 'workers' ELSE 'neither' END AS bound_by
FROM hours
