-- Simultaneous batches per cluster.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
spans AS (
    SELECT cluster_id, ts AS began, ts + to_milliseconds(batch_duration_ms) AS ended
    FROM reports JOIN stream_runs USING (run_id)
    WHERE batch_duration_ms > 0 AND cluster_id IS NOT NULL
),
instants AS (
    SELECT cluster_id, began AS instant FROM spans UNION SELECT cluster_id, ended FROM spans
),
levels AS (
    SELECT cluster_id, instant, count(*) AS batches,
           count(*) FILTER (began <= instant AND instant < ended) AS active,
           lead(epoch_us(instant)) OVER (PARTITION BY cluster_id ORDER BY instant)
               - epoch_us(instant) AS lasted
    FROM instants JOIN spans USING (cluster_id)
    GROUP BY cluster_id, instant
)
SELECT cluster_id, batches, max(active) AS peak_active,
       first(instant ORDER BY active DESC, instant) AS peak_at,
       sum(if(active >= 1, lasted, 0))::BIGINT AS busy_us,
       sum(if(active >= 2, lasted, 0))::BIGINT AS shared_us
FROM levels
GROUP BY cluster_id, batches
