-- Partitions in use, configured and advised per stateful run.
WITH used AS (
    SELECT run_id, max(list_max([op.num_shuffle_partitions FOR op IN state_operators])) AS in_use
    FROM stream_progress
    GROUP BY run_id
),
clusters AS (SELECT cluster_id, 4 * count(*) AS advised FROM cluster_nodes GROUP BY cluster_id)
SELECT run_id, in_use, shuffle_partitions AS configured,
       in_use <> shuffle_partitions AS setting_ignored, advised,
       CASE sign(in_use - advised)
           WHEN 1 THEN 'too_many' WHEN -1 THEN 'too_few' WHEN 0 THEN 'fits' ELSE 'unknown'
       END AS verdict
FROM used JOIN stream_runs USING (run_id) LEFT JOIN clusters USING (cluster_id)
WHERE in_use IS NOT NULL
