SELECT CASE WHEN age BETWEEN 0 AND 14 THEN '0-14'
            WHEN age BETWEEN 15 AND 39 THEN '15-39'
            WHEN age BETWEEN 40 AND 64 THEN '40-64'
            WHEN age BETWEEN 65 AND 110 THEN '65+'
            ELSE 'unknown'
       END AS age_band,
       p.has_coverage, count(DISTINCT p.patient_id) AS patients,
       count(DISTINCT v.patient_id) AS patients_seen, count(v.patient_id) AS visits,
       visits / patients AS visits_per_patient
FROM (
    SELECT *, 2024 - year(day) AS age FROM patient LEFT JOIN real_date ON date_id = birth_date_id
) p
LEFT JOIN booking v ON v.patient_id = p.patient_id AND came AND year(scheduled_on) = 2024
GROUP BY 1, 2
