WITH held AS (SELECT * FROM booking WHERE NOT called_off AND scheduled_at IS NOT NULL)
SELECT a.appointment_id, a.doctor_id, a.scheduled_at AS starts_at, count(*) AS collisions,
       count(*) FILTER (a.facility_id <> b.facility_id) AS elsewhere
FROM held a JOIN held b USING (doctor_id)
WHERE a.appointment_id <> b.appointment_id
  AND abs(date_diff('second', a.scheduled_at, b.scheduled_at)) < 600
GROUP BY ALL
