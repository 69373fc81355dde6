-- The trend of each machine's level metrics.
WITH readings AS (SELECT DISTINCT * FROM node_metrics WHERE isfinite(reading)),
numbered AS (
    SELECT *, row_number() OVER (series ORDER BY sampled_at) AS number, count(*) OVER series AS n,
           (epoch_us(sampled_at) - epoch_us(min(sampled_at) OVER series)) / 3.6e9 AS hours
    FROM readings
    WHERE NOT is_counter
    WINDOW series AS (PARTITION BY node_id, metric)
)
SELECT node_id, metric, count(*) AS samples, arg_min(reading, number) AS first_reading,
       arg_max(reading, number) AS last_reading,
       if(abs(regr_slope(reading, hours)) < 1e-6, 0, regr_slope(reading, hours)) AS slope_per_hour,
       min(reading) FILTER (number > n - n // 3) > max(reading) FILTER (number <= n // 3) AS growing
FROM numbered
WHERE n >= 6
GROUP BY node_id, metric
