WITH sent AS (
    SELECT message_id, target_table AS table_name, row_key,
           CASE WHEN NOT fits THEN 'misfit'
                WHEN row_key IS NULL THEN if(target_table IN ('patient', 'doctor'), 'no key', NULL)
                WHEN (target_table, row_key) IN (SELECT (table_name, row_key) FROM stored_key)
                  OR message_id > min(message_id) OVER (PARTITION BY target_table, row_key)
                THEN 'repeat'
           END AS fault
    FROM parsed_message
    WHERE change_kind = 'insert'
), need AS (
    SELECT l.message_id, parent.message_id AS provider
    FROM message_link l
    ANTI JOIN stored_key k ON k.table_name = l.parent_table AND k.row_key = l.parent_key
    LEFT JOIN sent parent ON parent.table_name = l.parent_table AND parent.row_key = l.parent_key
                         AND parent.fault IS NULL
), orphan AS (
    WITH RECURSIVE lost AS (
        SELECT message_id FROM need WHERE provider IS NULL
        UNION
        SELECT need.message_id FROM need JOIN lost ON lost.message_id = need.provider
    )
    SELECT message_id, 'orphan' AS link_fault FROM lost
), decided AS (
    SELECT table_name, row_key, coalesce(fault, link_fault, 'loaded') AS verdict
    FROM sent LEFT JOIN orphan USING (message_id)
)
SELECT d.table_name,
       (SELECT count(*) FROM stored_key k WHERE k.table_name = d.table_name) AS stored_rows,
       count(*) FILTER (verdict = 'misfit') AS misfits,
       count(*) FILTER (verdict = 'no key') AS null_keys,
       count(*) FILTER (verdict = 'repeat') AS repeated_keys,
       count(*) FILTER (verdict = 'orphan') AS orphans,
       count(*) FILTER (verdict = 'loaded') AS loaded,
       count(*) FILTER (verdict = 'loaded' AND row_key IS NULL) AS numbered,
       (SELECT count(*) FROM stored_key k WHERE k.table_name = d.table_name) + loaded AS total_rows
FROM declared_column d LEFT JOIN decided USING (table_name)
WHERE position = 1
GROUP BY d.table_name
