-- Gaps between reports that exceed the run's limit.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
gaps AS (
    SELECT run_id, batch_id, lead(batch_id) OVER run AS next_batch_id,
           ts + to_milliseconds(batch_duration_ms) AS gap_start, lead(ts) OVER run AS gap_end
    FROM reports
    WINDOW run AS (PARTITION BY run_id ORDER BY ts, batch_id)
)
SELECT gaps.*
FROM gaps LEFT JOIN stream_runs USING (run_id)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1000 * greatest(60_000, 3 * trigger_ms)
