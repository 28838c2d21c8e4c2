SELECT table_name, column_name, count(present) AS rows_checked,
       count(present) - count(row_key) AS violations
FROM declared_column
LEFT JOIN (
    SELECT *, true AS present FROM stored_key
    UNION ALL
    SELECT target_table, row_key, true FROM parsed_message WHERE fits AND change_kind = 'insert'
) USING (table_name)
WHERE position = 1
GROUP BY ALL
