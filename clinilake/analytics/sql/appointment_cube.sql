SELECT grouping(specialty_name, facility_name, year, has_coverage)::INT AS rolled_up,
       specialty_name, facility_name, year, has_coverage, count(*) AS appointments,
       count(*) FILTER (came) AS attended, count(*) FILTER (missed) AS no_shows,
       count(*) FILTER (called_off) AS cancelled, count(DISTINCT patient_id) AS patients
FROM (SELECT *, year(scheduled_on)::INT AS year FROM booking)
LEFT JOIN facility USING (facility_id)
GROUP BY CUBE (specialty_name, facility_name, year, has_coverage)
HAVING count(*) > 0
