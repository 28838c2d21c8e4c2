SELECT *, lag(prescription_id) OVER by_date AS previous_prescription_id,
       (prescribed_on - lag(prescribed_on) OVER by_date)::INT AS gap_days
FROM (
    SELECT DISTINCT patient_id, medication_id, prescription_id, prescribed_on
    FROM appointment
    JOIN prescription_item USING (prescription_id)
    JOIN prescription_total USING (prescription_id)
    WHERE patient_id IS NOT NULL AND medication_id IS NOT NULL AND prescribed_on IS NOT NULL
)
WINDOW by_date AS (PARTITION BY patient_id, medication_id ORDER BY prescribed_on, prescription_id)
QUALIFY gap_days <= 14
