WITH sent AS (
    SELECT *, message_id > min(message_id) OVER (PARTITION BY target_table, row_key)
              OR (target_table, row_key) IN (SELECT (table_name, row_key) FROM stored_key) AS taken
    FROM parsed_message
    WHERE change_kind = 'insert' AND target_table IN (SELECT table_name FROM declared_column)
      AND target_table NOT IN ('doctor', 'locality')
), orphan AS (
    SELECT l.message_id
    FROM message_link l
    ANTI JOIN stored_key k ON k.table_name = l.parent_table AND k.row_key = l.parent_key
    ANTI JOIN sent p
        ON p.batch_id = l.batch_id AND p.target_table = l.parent_table AND p.row_key = l.parent_key
    WHERE l.parent_table NOT IN ('doctor', 'locality')
)
SELECT batch_id, count(*) AS messages, count(*) FILTER (NOT fits) AS misfits,
       count(*) FILTER (fits AND if(row_key IS NULL, target_table = 'patient', taken))
           AS key_faults,
       count(*) FILTER (message_id IN (SELECT message_id FROM orphan)) AS orphans,
       misfits + key_faults + orphans = 0 AS admitted
FROM sent
GROUP BY batch_id
