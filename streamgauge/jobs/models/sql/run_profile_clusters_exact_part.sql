-- Each run's four traits.
WITH reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT run_id, ln(1 + greatest(avg(num_input_rows), 0)) AS log_rows,
       ln(1 + greatest(avg(batch_duration_ms), 0)) AS log_duration,
       ln(1 + greatest(max(list_max([op.num_rows_total FOR op IN state_operators])), 0))
           AS log_state,
       count(*) FILTER (num_input_rows = 0) / count(*) AS idle_share
FROM reports
GROUP BY run_id
