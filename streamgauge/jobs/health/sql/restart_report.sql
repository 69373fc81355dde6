-- Downtime and redone batches per restart.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
restarts AS (
    SELECT run_id, query_id, (row_number() OVER starts - 1)::INTEGER AS restart_no,
           lag(run_id) OVER starts AS previous_run_id, lag(outcome) OVER starts AS previous_outcome,
           lag(started_at) OVER starts AS previous_start
    FROM stream_runs
    WINDOW starts AS (PARTITION BY query_id ORDER BY started_at, run_id)
    QUALIFY restart_no > 0
),
spans AS (
    SELECT run_id, min(ts) AS first_start, max(ts + to_milliseconds(batch_duration_ms)) AS last_end,
           list(batch_id) AS batch_ids
    FROM reports
    GROUP BY run_id
)
SELECT r.* EXCLUDE (previous_start), coalesce(earlier.last_end, previous_start) AS down_from,
       epoch_us(later.first_start) - epoch_us(down_from) AS downtime_us,
       coalesce(len(list_intersect(earlier.batch_ids, later.batch_ids)), 0) AS redone_batches
FROM restarts r
LEFT JOIN spans earlier ON earlier.run_id = r.previous_run_id
LEFT JOIN spans later ON later.run_id = r.run_id
