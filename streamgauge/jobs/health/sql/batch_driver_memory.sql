-- Each report with the latest recent heap reading of its cluster's driver nodes.
WITH reports AS (
    SELECT DISTINCT *, list_sum([op.num_rows_total FOR op IN state_operators])::BIGINT AS state_rows
    FROM stream_progress
),
readings AS (SELECT DISTINCT * FROM node_metrics WHERE isfinite(reading)),
heaps AS (
    SELECT cluster_id, node_id, sampled_at, reading
    FROM readings JOIN cluster_nodes USING (node_id)
    WHERE metric = 'heap_used_bytes' AND node_role = 'driver'
)
SELECT run_id, batch_id, ts, state_rows, node_id, sampled_at, reading AS heap_bytes
FROM reports
LEFT JOIN stream_runs r USING (run_id)
LEFT JOIN heaps h
       ON h.cluster_id = r.cluster_id AND sampled_at BETWEEN ts - INTERVAL 30 MINUTE AND ts
QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY sampled_at DESC, node_id) = 1
