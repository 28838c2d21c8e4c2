-- The filled links of fitting inserts.
SELECT message_id, batch_id, table_name, column_name, parent_table,
       try_cast(fields[position] AS BIGINT) AS parent_key
FROM parsed_message JOIN declared_column ON table_name = target_table
WHERE change_kind = 'insert' AND fits AND parent_table IS NOT NULL AND parent_key IS NOT NULL
