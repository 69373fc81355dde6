-- The runs that are scored, with their labels.
SELECT run_id, outcome = 'out_of_memory' AS ran_out
FROM stream_runs
WHERE outcome IS NULL OR regexp_matches(query_id, '^[0-3]')
