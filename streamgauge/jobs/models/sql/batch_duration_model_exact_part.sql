-- The newest fifth of each run's working batches.
WITH reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT run_id, batch_id, batch_duration_ms AS actual_ms
FROM reports
WHERE num_input_rows > 0 AND batch_duration_ms > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY batch_id DESC)
        <= count(*) OVER (PARTITION BY run_id) // 5
