-- Files per sink table.
WITH attempts AS (SELECT DISTINCT * FROM task_metrics)
SELECT sink_table, count(DISTINCT run_id) AS runs, count(*) AS files,
       sum(output_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (output_bytes < 1_048_576) AS small_files,
       small_files / files AS small_share,
       (total_bytes + 134_217_727) // 134_217_728 AS files_needed
FROM attempts JOIN stream_runs USING (run_id)
WHERE succeeded AND output_bytes > 0 AND sink_table IS NOT NULL
GROUP BY sink_table
