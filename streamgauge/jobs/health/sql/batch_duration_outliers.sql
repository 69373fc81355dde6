-- Working batches more than six spreads above their run's median.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
centred AS (
    SELECT *, quantile_disc(batch_duration_ms, 0.5) OVER (PARTITION BY run_id) AS median_ms
    FROM reports
    WHERE num_input_rows > 0
    QUALIFY count(*) OVER (PARTITION BY run_id) >= 10
)
SELECT run_id, batch_id, batch_duration_ms, median_ms,
       greatest(1, quantile_disc(abs(batch_duration_ms - median_ms), 0.5)
                       OVER (PARTITION BY run_id)) AS spread_ms
FROM centred
QUALIFY batch_duration_ms - median_ms > 6 * spread_ms
