-- Overruns per run with a fixed interval.
WITH reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT run_id, trigger_ms, count(*) AS batches,
       count(*) FILTER (batch_duration_ms > trigger_ms) AS overruns,
       sum(greatest(batch_duration_ms - trigger_ms, 0))::BIGINT AS overrun_ms,
       list_sort(list(batch_duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms,
       sum(batch_duration_ms) / (count(*) * trigger_ms) AS utilization
FROM reports JOIN stream_runs USING (run_id)
WHERE trigger_ms > 0
GROUP BY run_id, trigger_ms
