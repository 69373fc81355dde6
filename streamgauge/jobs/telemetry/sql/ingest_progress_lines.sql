-- Each listener line's verdict, with the main figures of the accepted ones.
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
)
SELECT line_id,
       CASE WHEN objects.body IS NULL THEN 'unreadable'
            WHEN (objects.body ->> '$.event') IS DISTINCT FROM 'progress' THEN 'other_event'
            WHEN run_id IS NULL THEN 'invalid'
            ELSE 'accepted' END AS verdict,
       query_id, run_id, batch_id, ts, batch_duration_ms, num_input_rows,
       list_sum([
           try_cast(regexp_extract(size::VARCHAR, '^-?\d+$') AS BIGINT)
           FOR size IN json_extract(accepted.body, '$.stateOperators[*].numRowsTotal')
       ])::BIGINT AS state_rows
FROM objects LEFT JOIN accepted USING (line_id)
