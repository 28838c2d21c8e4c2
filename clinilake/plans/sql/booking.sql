-- Every appointment with what its links lead to; null where a link leads nowhere.
SELECT a.*, ds.doctor_id, ds.specialty_id, s.specialty_name, p.has_coverage,
       s.specialty_id IS NOT NULL AS has_specialty,
       p.patient_id IS NOT NULL AS has_patient,
       scheduled.day AS scheduled_on, requested.day AS requested_on,
       coalesce(a.status = 'Atendido', false) AS came,
       coalesce(upper(a.status) = 'AUSENTE', false) AS missed,
       coalesce(a.status = 'Cancelado', false) AS called_off,
       CASE WHEN a.scheduled_time SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-5])'
            THEN scheduled.day + a.scheduled_time[1:8]::TIME - to_hours(a.scheduled_time[9:]::INT)
       END AS scheduled_at,
       CASE WHEN a.attended_time SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-5])'
            THEN seen.day + a.attended_time[1:8]::TIME - to_hours(a.attended_time[9:]::INT)
       END AS attended_at
FROM appointment a
LEFT JOIN doctor_specialty ds ON ds.doctor_specialty_id = a.doctor_specialty_id
LEFT JOIN specialty s ON s.specialty_id = ds.specialty_id
LEFT JOIN patient p ON p.patient_id = a.patient_id
LEFT JOIN real_date scheduled ON scheduled.date_id = a.scheduled_date_id
LEFT JOIN real_date requested ON requested.date_id = a.requested_date_id
LEFT JOIN real_date seen ON seen.date_id = a.attended_date_id
