WITH child AS (
    SELECT 'appointment' AS table_name, COLUMNS ('_id$') FROM appointment
    UNION ALL BY NAME SELECT 'prescription' AS table_name, * FROM prescription
    UNION ALL BY NAME
    SELECT 'prescription_item' AS table_name, COLUMNS ('_id$') FROM prescription_item
    UNION ALL BY NAME SELECT 'payment' AS table_name, COLUMNS ('_id$') FROM payment
    UNION ALL BY NAME SELECT 'patient' AS table_name, COLUMNS ('_id$') FROM patient
    UNION ALL BY NAME SELECT 'doctor_specialty' AS table_name, * FROM doctor_specialty
    UNION ALL BY NAME SELECT 'facility' AS table_name, COLUMNS ('_id$') FROM facility
), named AS (
    SELECT * FROM (UNPIVOT child ON COLUMNS ('_id$') INTO NAME column_name VALUE parent_key)
    UNION ALL
    SELECT table_name, column_name, parent_key FROM message_link
), known (parent_table, parent_key) AS (
    SELECT * FROM stored_key
    UNION ALL
    SELECT target_table, row_key FROM parsed_message WHERE fits AND change_kind = 'insert'
), orphan AS (
    SELECT table_name, column_name, parent_key
    FROM named
    JOIN declared_column USING (table_name, column_name)
    ANTI JOIN known USING (parent_table, parent_key)
)
SELECT table_name, column_name, parent_table, count(parent_key) AS violations,
       count(DISTINCT parent_key) AS missing_keys
FROM declared_column LEFT JOIN orphan USING (table_name, column_name)
WHERE parent_table IS NOT NULL
GROUP BY ALL
