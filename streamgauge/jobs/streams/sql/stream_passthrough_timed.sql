-- The base table per arrival minute.
SELECT date_trunc('minute', arrived_at) AS arrival_minute, count(*) AS row_count,
       count(DISTINCT id) AS id_count, max(event_time) AS max_event_time
FROM input_table
GROUP BY ALL
