-- Base events per minute and id.
SELECT date_trunc('minute', event_time) AS start, id, count(*) AS count
FROM input_table
WHERE event_time IS NOT NULL
GROUP BY ALL
