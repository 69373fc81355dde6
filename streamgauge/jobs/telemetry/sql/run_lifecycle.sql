-- Each run's start, idle notices and final line.
WITH objects AS (
    SELECT line_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS body
    FROM listener_log
),
fields AS (
    SELECT line_id, body ->> '$.event' AS event,
           if(json_type(body, '$.runId') = 'VARCHAR', body ->> '$.runId', NULL) AS run_id,
           if(regexp_full_match(body ->> '$.timestamp',
                                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z'),
              try_cast(body ->> '$.timestamp' AS TIMESTAMPTZ), NULL) AS ts,
           if(json_type(body, '$.exception') = 'VARCHAR', body ->> '$.exception', NULL) AS exception
    FROM objects
),
runs AS (
    SELECT run_id, min(ts) FILTER (event = 'started') AS started_at,
           max(ts) FILTER (event = 'terminated') AS ended_at,
           count(DISTINCT ts) FILTER (event = 'idle') AS idle_notices,
           first(exception ORDER BY ts DESC, line_id DESC) FILTER (event = 'terminated') AS failure
    FROM fields
    WHERE event IN ('started', 'idle', 'terminated') AND run_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY run_id
)
SELECT run_id, started_at, ended_at, idle_notices,
       CASE WHEN ended_at IS NULL THEN 'open' WHEN failure IS NULL THEN 'stopped' ELSE 'failed' END
           AS status,
       regexp_extract(failure, '^[^:\n]*') AS error_class
FROM runs
