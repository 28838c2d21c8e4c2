SELECT specialty_name, doctor_id, doctor_specialty_id
FROM doctor_specialty LEFT JOIN specialty USING (specialty_id)
ORDER BY ALL NULLS LAST
