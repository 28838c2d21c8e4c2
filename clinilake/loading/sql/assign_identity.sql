SELECT message_id, target_table,
       coalesce(
           row_key,
           greatest(0, largest, max(row_key) OVER (PARTITION BY target_table))
               + count(*) FILTER (row_key IS NULL)
                     OVER (PARTITION BY target_table ORDER BY message_id)
       ) AS assigned_key,
       row_key IS NOT NULL AS was_supplied
FROM parsed_message
LEFT JOIN (SELECT table_name, max(row_key) AS largest FROM stored_key GROUP BY ALL)
    ON table_name = target_table
WHERE fits AND change_kind = 'insert' AND target_table NOT IN ('patient', 'doctor')
