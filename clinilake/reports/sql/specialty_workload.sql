SELECT *, ((200 * appointments + doctors) // nullif(2 * doctors, 0))::DOUBLE / 100
          AS appointments_per_doctor
FROM (
    SELECT specialty_name, count(*) AS appointments, count(*) FILTER (came) AS attended,
           (SELECT count(DISTINCT doctor_id)
            FROM doctor_specialty JOIN specialty s USING (specialty_id)
            WHERE s.specialty_name = b.specialty_name) AS doctors
    FROM booking b
    WHERE specialty_name IS NOT NULL
    GROUP BY specialty_name
)
