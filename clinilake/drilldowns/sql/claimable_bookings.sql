SELECT appointment_id, prescription_id, patient_id
FROM booking
WHERE has_coverage AND prescription_id IS NOT NULL
