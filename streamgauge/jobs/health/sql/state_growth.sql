-- The trend of each run's state size.
WITH reports AS (
    SELECT DISTINCT *, list_sum([op.num_rows_total FOR op IN state_operators])::BIGINT AS state_rows
    FROM stream_progress
),
steps AS (
    SELECT *, state_rows - lag(state_rows) OVER (PARTITION BY run_id ORDER BY batch_id) AS step,
           batch_id - min(batch_id) OVER (PARTITION BY run_id) AS x
    FROM reports
    WHERE state_rows IS NOT NULL
)
SELECT run_id, count(*) AS batches, arg_min(state_rows, batch_id) AS first_rows,
       arg_max(state_rows, batch_id) AS last_rows,
       if(abs(regr_slope(state_rows, x)) < 1e-6, 0, regr_slope(state_rows, x)) AS slope,
       count(*) FILTER (step > 0) AS rises, count(*) FILTER (step < 0) AS falls,
       rises / (batches - 1) AS rising_share, rises >= 10 AND falls = 0 AS growing
FROM steps
GROUP BY run_id
HAVING count(*) >= 2
