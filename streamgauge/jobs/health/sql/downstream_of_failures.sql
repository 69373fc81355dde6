-- Dead queries and all they feed; no shortest path is longer than the number of queries.
WITH RECURSIVE latest AS (
    FROM stream_runs
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY started_at DESC, run_id DESC) = 1
),
feeds AS (
    SELECT DISTINCT writer.query_id AS feeder, reader.query_id AS fed
    FROM latest writer
    JOIN (SELECT query_id, unnest(source_tables) AS source FROM latest) reader
      ON reader.source = writer.sink_table
),
walks(query_id, hops, cause) AS (
    SELECT query_id, 0, query_id FROM latest WHERE outcome IN ('failed', 'out_of_memory')
    UNION
    SELECT fed, hops + 1, cause
    FROM walks JOIN feeds ON feeder = query_id
    WHERE hops < (SELECT count(*) FROM latest)
)
SELECT query_id, min(hops) AS hops, first(cause ORDER BY walks.hops, cause) AS cause_query_id
FROM walks
GROUP BY query_id
