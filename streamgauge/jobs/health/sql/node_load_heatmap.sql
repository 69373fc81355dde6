-- Load per machine and hour.
WITH readings AS (SELECT DISTINCT * FROM node_metrics WHERE isfinite(reading)),
stepped AS (
    SELECT *, lag(reading) OVER (PARTITION BY node_id, metric ORDER BY sampled_at) AS earlier
    FROM readings
),
advanced AS (SELECT *, if(reading < earlier, reading, reading - earlier) AS increase FROM stepped)
SELECT node_id, date_trunc('hour', sampled_at) AS hour_start,
       avg(reading) FILTER (metric = 'cpu_pct') AS mean_cpu,
       max(reading) FILTER (metric = 'heap_used_bytes') / nullif(memory_bytes, 0) AS heap_share,
       sum(increase) FILTER (metric = 'net_in_bytes') AS net_bytes,
       sum(increase) FILTER (metric = 'gc_time_ms') AS gc_ms
FROM advanced LEFT JOIN cluster_nodes USING (node_id)
GROUP BY node_id, hour_start, memory_bytes
