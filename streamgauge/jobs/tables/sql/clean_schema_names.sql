-- Each account's schema name, and how many accounts share it.
WITH named AS (
    SELECT id, translate(user_name || '_streams', '+@.', '___') AS schema_name FROM accounts
)
SELECT id, schema_name, regexp_full_match(schema_name, '[A-Za-z0-9_]+') AS is_plain,
       if(schema_name IS NULL, NULL, count(*) OVER same_name) AS shared_by
FROM named
WINDOW same_name AS (
    PARTITION BY translate(schema_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
