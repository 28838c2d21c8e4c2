SELECT locality_id, specialty_name, year(scheduled_on)::INT AS year,
       month(scheduled_on)::INT AS month,
       if(count(DISTINCT patient_id) >= 5, count(DISTINCT patient_id), NULL) AS patients,
       if(patients IS NULL, NULL, count(*)) AS visits, patients IS NULL AS suppressed
FROM booking JOIN patient USING (patient_id)
WHERE came AND has_specialty AND scheduled_on IS NOT NULL
GROUP BY 1, 2, 3, 4
