-- Throughput per minute and query name.
WITH reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT date_trunc('minute', ts) AS start, query_name, count(*) AS batches,
       sum(num_input_rows)::BIGINT AS input_rows, max(batch_duration_ms) AS max_duration_ms,
       1000 * sum(num_input_rows) / nullif(sum(batch_duration_ms), 0) AS processing_rate
FROM reports
GROUP BY ALL
