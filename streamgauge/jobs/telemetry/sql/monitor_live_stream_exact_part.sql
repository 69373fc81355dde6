WITH hours AS (
    SELECT DISTINCT date_trunc('hour', arrived_at) AS arrival_hour FROM input_table
), cluster AS (
    SELECT min(cluster_id) AS cluster_id,
           4 * nullif(count(*), 0) AS advised_partitions,
           sum(memory_bytes)::BIGINT AS capacity_bytes
    FROM cluster_nodes
    WHERE cluster_id = (SELECT min(cluster_id) FROM cluster_nodes)
)
SELECT arrival_hour,
       count(*) AS input_rows,
       count(DISTINCT (date_trunc('minute', event_time), id)) FILTER (event_time IS NOT NULL)
           AS state_keys,
       cluster.*
FROM hours JOIN input_table ON date_trunc('hour', arrived_at) <= arrival_hour, cluster
GROUP BY ALL
