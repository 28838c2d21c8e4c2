SELECT now.facility_id, now.year, len(now.people) AS patients, now.covered,
       len(list_intersect(now.people, coalesce(earlier.people, []))) AS kept,
       patients - kept AS gained, coalesce(len(earlier.people), 0) - kept AS lost
FROM (
    SELECT facility_id, year(scheduled_on)::INT AS year, list(DISTINCT patient_id) AS people,
           count(DISTINCT patient_id) FILTER (has_coverage) AS covered
    FROM booking WHERE came AND patient_id IS NOT NULL GROUP BY ALL
) now
LEFT JOIN (
    SELECT facility_id, year(scheduled_on) AS year, list(DISTINCT patient_id) AS people
    FROM booking WHERE came AND patient_id IS NOT NULL GROUP BY ALL
) earlier ON earlier.facility_id = now.facility_id AND earlier.year = now.year - 1
WHERE now.facility_id IS NOT NULL AND now.year IS NOT NULL
