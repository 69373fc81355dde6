-- Keys and rows per arrival minute, which no number of partitions changes.
SELECT date_trunc('minute', arrived_at) AS arrival_minute, unnest([4, 8, 200]) AS partition_count,
       count(DISTINCT (date_trunc('minute', event_time), id)) AS key_count, count(*) AS row_count
FROM input_table
WHERE event_time IS NOT NULL
GROUP BY arrival_minute
