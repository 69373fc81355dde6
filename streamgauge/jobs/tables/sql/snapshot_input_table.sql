-- The profile of the base table's two frozen columns.
SELECT 'id' AS column_name, 1 AS column_no, 'bigint' AS data_type, count(*) AS row_count,
       count(id) AS filled_rows, count(DISTINCT id) AS distinct_values
FROM input_table
UNION ALL
SELECT 'event_time', 2, 'timestamp', count(*), count(event_time), count(DISTINCT event_time)
FROM input_table
