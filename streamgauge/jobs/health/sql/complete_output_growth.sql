-- Written and changed rows per complete-mode run.
WITH reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT run_id, count(*) AS batches, arg_min(sink.num_output_rows, batch_id) AS first_output,
       arg_max(sink.num_output_rows, batch_id) AS last_output,
       sum(sink.num_output_rows)::BIGINT AS written_rows,
       coalesce(sum(list_sum([op.num_rows_updated FOR op IN state_operators])), 0)::BIGINT
           AS changed_rows,
       written_rows / nullif(changed_rows, 0) AS rewrite_factor
FROM reports JOIN stream_runs USING (run_id)
WHERE output_mode = 'complete' AND sink.num_output_rows > 0
GROUP BY run_id
