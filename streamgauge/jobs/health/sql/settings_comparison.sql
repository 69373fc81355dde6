-- Duration and state by settings, with subtotals.
WITH reports AS (
    SELECT DISTINCT *, list_sum([op.num_rows_total FOR op IN state_operators])::BIGINT AS state_rows
    FROM stream_progress
),
placed AS (
    SELECT *, watermark_delay IS NOT NULL AS watermarked,
           [op FOR op IN state_operators
            IF op.memory_used_bytes IS NOT NULL AND op.num_rows_total IS NOT NULL] AS measured
    FROM reports JOIN stream_runs USING (run_id)
)
SELECT (3 - bit_count(grouping(output_mode, watermarked, state_store)))::INTEGER AS depth,
       output_mode, watermarked, state_store, count(DISTINCT run_id) AS runs, count(*) AS batches,
       avg(batch_duration_ms) AS mean_duration_ms, max(state_rows) AS peak_state_rows,
       sum(list_sum([op.memory_used_bytes FOR op IN measured]))
           / nullif(sum(list_sum([op.num_rows_total FOR op IN measured])), 0) AS bytes_per_key
FROM placed
GROUP BY ROLLUP (output_mode, watermarked, state_store)
HAVING count(*) > 0
