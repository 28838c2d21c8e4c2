SELECT p.locality_id AS home_locality_id, f.locality_id AS care_locality_id, count(*) AS visits,
       count(DISTINCT patient_id) AS patients,
       visits / sum(visits) OVER (PARTITION BY p.locality_id) AS share_of_home,
       visits / sum(visits) OVER (PARTITION BY f.locality_id) AS share_of_care
FROM appointment JOIN patient p USING (patient_id) JOIN facility f USING (facility_id)
WHERE status = 'Atendido'
GROUP BY p.locality_id, f.locality_id
