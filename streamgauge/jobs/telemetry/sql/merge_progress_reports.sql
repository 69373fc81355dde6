-- The stored reports, overlaid with the last logged version of each.
WITH objects AS (
    SELECT line_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS body
    FROM listener_log
),
fields AS (
    SELECT *, if(json_type(body, '$.id') = 'VARCHAR', body ->> '$.id', NULL) AS query_id,
           if(json_type(body, '$.runId') = 'VARCHAR', body ->> '$.runId', NULL) AS run_id,
           try_cast(regexp_extract((body -> '$.batchId')::VARCHAR, '^-?\d+$') AS BIGINT)
               AS batch_id,
           if(regexp_full_match(body ->> '$.timestamp',
                                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z'),
              try_cast(body ->> '$.timestamp' AS TIMESTAMPTZ), NULL) AS ts,
           try_cast(regexp_extract((body -> '$.batchDuration')::VARCHAR, '^-?\d+$') AS BIGINT)
               AS batch_duration_ms,
           try_cast(regexp_extract((body -> '$.numInputRows')::VARCHAR, '^-?\d+$') AS BIGINT)
               AS num_input_rows
    FROM objects
),
accepted AS (
    FROM fields
    WHERE (body ->> '$.event') = 'progress' AND COLUMNS(*) IS NOT NULL
),
logged AS (
    FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY run_id, batch_id ORDER BY received_at DESC, line_id DESC
    ) = 1
),
reports AS (SELECT DISTINCT * FROM stream_progress)
SELECT run_id, batch_id, coalesce(l.query_id, r.query_id) AS query_id, coalesce(l.ts, r.ts) AS ts,
       coalesce(l.batch_duration_ms, r.batch_duration_ms) AS batch_duration_ms,
       coalesce(l.num_input_rows, r.num_input_rows) AS num_input_rows,
       CASE WHEN l.ts IS NULL THEN 'kept' WHEN r.ts IS NULL THEN 'inserted' ELSE 'replaced' END
           AS action
FROM reports r FULL JOIN logged l USING (run_id, batch_id)
