-- Stretches of five or more working batches with one watermark.
WITH reports AS (SELECT DISTINCT * FROM stream_progress),
working AS (
    SELECT *, event_time['watermark'] AS watermark,
           row_number() OVER (PARTITION BY run_id ORDER BY batch_id)
               - row_number() OVER (PARTITION BY run_id, watermark ORDER BY batch_id) AS stretch
    FROM reports
    WHERE num_input_rows > 0 AND watermark IS NOT NULL
),
silent AS (
    SELECT run_id, watermark, stretch, source.description
    FROM (SELECT run_id, watermark, stretch, unnest(sources) AS source FROM working)
    GROUP BY ALL
    HAVING bool_and(source.num_input_rows = 0)
)
SELECT run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS batches, watermark, sum(num_input_rows)::BIGINT AS input_rows,
       (SELECT min(description) FROM silent s
        WHERE s.run_id = w.run_id AND s.watermark = w.watermark AND s.stretch = w.stretch)
           AS silent_source
FROM working w
GROUP BY run_id, watermark, stretch
HAVING count(*) >= 5
