SELECT facility_id, count(*) AS appointments,
       count(*) FILTER (
           scheduled_date_id IS NOT NULL AND s.date_id IS NULL
           OR attended_date_id IS NOT NULL AND a.date_id IS NULL
       ) AS dangling_dates,
       count(*) FILTER (requested_on > scheduled_on) AS negative_waits,
       count(*) FILTER (came AND attended_date_id IS NULL) AS attended_undated,
       count(*) FILTER (called_off AND reason_id IS NULL) AS cancelled_without_reason,
       count(*) FILTER (
           trim(upper(status), ' ') IN ('ATENDIDO', 'CANCELADO', 'AUSENTE')
           AND NOT (came OR called_off OR missed)
       ) AS missed_statuses,
       count(*) - count(DISTINCT (
           patient_id, doctor_specialty_id, scheduled_date_id, attended_date_id, requested_date_id,
           reason_id, prescription_id, status, scheduled_time, attended_time
       )) AS double_entries
FROM booking
LEFT JOIN calendar s ON s.date_id = scheduled_date_id
LEFT JOIN calendar a ON a.date_id = attended_date_id
GROUP BY facility_id
