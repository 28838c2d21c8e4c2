SELECT doctor_specialty_id, doctor_id, count(appointment_id) AS appointments
FROM doctor_specialty LEFT JOIN appointment USING (doctor_specialty_id)
GROUP BY ALL
