SELECT patient_id, person_id, count(appointment_id) AS moved_appointments
FROM patient_identity_clusters LEFT JOIN appointment USING (patient_id)
WHERE person_id <> patient_id
GROUP BY ALL
