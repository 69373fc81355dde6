-- Position and lag of each run's watermark.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
entries AS (
    SELECT run_id, batch_id, key, try_cast(text AS TIMESTAMPTZ) AS instant
    FROM (SELECT run_id, batch_id, unnest(map_keys(event_time)) AS key,
                 unnest(map_values(event_time)) AS text
          FROM reports)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
      AND epoch_us(instant) > 0
)
SELECT run_id, count(*) AS batches, arg_max(mark.instant, batch_id) AS last_watermark,
       avg(epoch_ms(newest.instant) - epoch_ms(mark.instant)) AS mean_lag_ms,
       max(epoch_ms(newest.instant) - epoch_ms(mark.instant)) AS max_lag_ms,
       coalesce(sum(list_sum([op.num_rows_dropped_by_watermark FOR op IN state_operators])), 0)
           ::BIGINT AS dropped_rows
FROM reports
JOIN (FROM entries WHERE key = 'watermark') mark USING (run_id, batch_id)
LEFT JOIN (FROM entries WHERE key = 'max') newest USING (run_id, batch_id)
GROUP BY run_id
