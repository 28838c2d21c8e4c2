SELECT facility_id, count(*) AS appointments,
       (SELECT count(*) FROM appointment) AS network_appointments
FROM appointment
GROUP BY facility_id
