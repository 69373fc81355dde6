-- Each query's newest report.
WITH reports AS (
    SELECT DISTINCT *, list_sum([op.num_rows_total FOR op IN state_operators])::BIGINT AS state_rows
    FROM stream_progress
)
SELECT query_id, query_name, run_id, batch_id, ts, num_input_rows, batch_duration_ms, state_rows
FROM reports
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY ts DESC, batch_id DESC, run_id DESC) = 1
