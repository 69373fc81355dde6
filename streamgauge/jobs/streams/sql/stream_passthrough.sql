-- Every row of the base table.
SELECT id, event_time, arrived_at FROM input_table
