-- The number and the longest of the working batches per query name.
WITH reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT query_name, count(*) AS batches, max(batch_duration_ms) AS max_ms
FROM reports
WHERE num_input_rows > 0
GROUP BY query_name
