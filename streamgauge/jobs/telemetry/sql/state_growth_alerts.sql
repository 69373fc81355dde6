-- The tenth rise of a run's state after each fall.
WITH reports AS (
    SELECT DISTINCT *, list_sum([op.num_rows_total FOR op IN state_operators])::BIGINT AS state_rows
    FROM stream_progress
),
steps AS (
    SELECT *, state_rows - lag(state_rows) OVER (PARTITION BY run_id ORDER BY ts, batch_id) AS step
    FROM reports
    WHERE state_rows IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (step < 0) OVER (PARTITION BY run_id ORDER BY ts, batch_id) AS falls
    FROM steps
)
SELECT run_id, batch_id, ts, state_rows
FROM spells
WHERE step > 0
QUALIFY row_number() OVER (PARTITION BY run_id, falls ORDER BY ts, batch_id) = 10
