SELECT prescription_id, patient_id, prescribed_on, cost, paid,
       list(struct_pack(item_id, medication_id, price) ORDER BY item_id) AS claim_lines
FROM prescription_total
JOIN (
    SELECT prescription_id, arg_min(patient_id, appointment_id) AS patient_id
    FROM booking WHERE has_coverage GROUP BY ALL
) USING (prescription_id)
JOIN prescription_item USING (prescription_id)
WHERE cost > 0 AND cost > paid
GROUP BY ALL
