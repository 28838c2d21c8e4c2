SELECT facility_id, count(*) AS appointments, count(DISTINCT patient_id) AS patients,
       ((200 * appointments + patients) // nullif(2 * patients, 0))::DOUBLE / 100
           AS appointments_per_patient
FROM appointment
GROUP BY facility_id
