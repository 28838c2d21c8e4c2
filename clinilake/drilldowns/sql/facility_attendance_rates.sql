SELECT facility_id, count(*) AS appointments, count(*) FILTER (came) AS attended,
       ((20000 * attended + appointments) // (2 * appointments))::DOUBLE / 100 AS attendance_pct
FROM booking
GROUP BY facility_id
