-- Size, removals and drops per run and stateful operator.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
entries AS (
    SELECT run_id, batch_id, generate_subscripts(state_operators, 1)::INTEGER AS operator_no,
           unnest(state_operators) AS op
    FROM reports
)
SELECT run_id, operator_no, last(op.operator_name ORDER BY batch_id) AS operator_name,
       count(*) AS batches, last(op.num_rows_total ORDER BY batch_id) AS last_rows,
       last(op.memory_used_bytes ORDER BY batch_id) AS last_bytes,
       max(op.num_rows_total) AS peak_rows, max(op.memory_used_bytes) AS peak_bytes,
       sum(op.num_rows_removed)::BIGINT AS removed_rows,
       sum(op.num_rows_dropped_by_watermark)::BIGINT AS dropped_rows
FROM entries
WHERE op IS NOT NULL
GROUP BY run_id, operator_no
