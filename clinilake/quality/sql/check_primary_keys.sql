SELECT table_name, column_name, count(holders) AS violations,
       coalesce(sum(holders - 1), 0)::BIGINT AS surplus_rows
FROM declared_column
LEFT JOIN (
    SELECT table_name, count(row_key) AS holders
    FROM (
        SELECT * FROM stored_key
        UNION ALL
        SELECT target_table, row_key FROM parsed_message WHERE fits AND change_kind = 'insert'
    )
    GROUP BY table_name, row_key
    HAVING holders > 1
) USING (table_name)
WHERE position = 1
GROUP BY ALL
