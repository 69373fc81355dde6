-- The growth of each run's state against its cluster's memory.
WITH sizes AS (
    SELECT DISTINCT run_id, batch_id, ts,
           list_sum([op.memory_used_bytes FOR op IN state_operators])::BIGINT AS size,
           (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY run_id))) / 3.6e9 AS hours
    FROM stream_progress
),
fits AS (
    SELECT run_id, arg_max(size, batch_id) AS last_bytes,
           if(abs(regr_slope(size, hours)) < 1, 0, regr_slope(size, hours)) AS bytes_per_hour
    FROM sizes
    WHERE size IS NOT NULL
    GROUP BY run_id
    HAVING count(DISTINCT ts) >= 5
),
clusters AS (
    SELECT cluster_id, sum(memory_bytes)::BIGINT AS capacity_bytes FROM cluster_nodes GROUP BY ALL
)
SELECT run_id, last_bytes, bytes_per_hour, capacity_bytes,
       CASE WHEN capacity_bytes IS NOT NULL AND bytes_per_hour > 0
            THEN greatest(0, (capacity_bytes - last_bytes) / bytes_per_hour) END AS hours_left
FROM fits LEFT JOIN stream_runs USING (run_id) LEFT JOIN clusters USING (cluster_id)
