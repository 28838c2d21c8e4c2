SELECT specialty_name, count(DISTINCT doctor_id) AS doctors
FROM doctor_specialty JOIN specialty USING (specialty_id)
GROUP BY ALL
