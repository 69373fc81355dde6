-- Time per run and phase.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
phases AS (
    FROM (SELECT run_id, batch_id, unnest(map_keys(duration_ms)) AS phase,
                 unnest(map_values(duration_ms)) AS ms
          FROM reports)
    WHERE phase <> 'triggerExecution' AND ms IS NOT NULL
)
SELECT run_id, phase, count(*) AS batches, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms,
       sum(ms) / nullif(sum(sum(ms)) OVER (PARTITION BY run_id), 0) AS share,
       (row_number() OVER (PARTITION BY run_id ORDER BY sum(ms) DESC, phase))::INTEGER AS place
FROM phases
GROUP BY run_id, phase
