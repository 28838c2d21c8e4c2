SELECT facility_id, specialty_name, count(*) AS appointments,
       (SELECT count(DISTINCT doctor_id)
        FROM doctor_specialty JOIN specialty s USING (specialty_id)
        WHERE s.specialty_name = b.specialty_name) AS doctors
FROM booking b
WHERE specialty_name IS NOT NULL
GROUP BY facility_id, specialty_name
