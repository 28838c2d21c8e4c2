WITH request AS (
    SELECT DISTINCT target_table AS table_name, row_key
    FROM parsed_message
    WHERE change_kind = 'delete' AND row_key IS NOT NULL
      AND target_table IN ('appointment', 'prescription_item', 'payment', 'prescription', 'patient')
), link (table_name, row_key, parent_table, parent_key) AS (
    SELECT 'appointment', appointment_id, 'patient', patient_id FROM appointment
    UNION ALL SELECT 'appointment', appointment_id, 'prescription', prescription_id FROM appointment
    UNION ALL SELECT 'payment', payment_id, 'prescription', prescription_id FROM payment
    UNION ALL
    SELECT 'prescription_item', item_id, 'prescription', prescription_id FROM prescription_item
)
SELECT r.table_name, r.row_key,
       CASE WHEN count(k.row_key) = 0 THEN 'missing'
            WHEN count(parent_key) > 0 THEN 'refused'
            ELSE 'deleted'
       END AS outcome,
       count(parent_key) AS blocking_rows
FROM request r
LEFT JOIN stored_key k ON k.table_name = r.table_name AND k.row_key = r.row_key
LEFT JOIN (FROM link ANTI JOIN request USING (table_name, row_key))
    ON parent_table = k.table_name AND parent_key = k.row_key
GROUP BY 1, 2
