SELECT patient_id,
       first(appointment_id ORDER BY scheduled_on, appointment_id) AS first_appointment_id,
       min(scheduled_on) AS first_on, max(scheduled_on) AS last_on, count(*) AS no_shows,
       visits_after = 0 AS still_open
FROM (
    SELECT *, count(*) FILTER (came) OVER (
               PARTITION BY patient_id ORDER BY scheduled_on DESC, appointment_id DESC
           ) AS visits_after
    FROM booking
    WHERE (came OR missed) AND patient_id IS NOT NULL AND scheduled_on IS NOT NULL
)
WHERE missed
GROUP BY patient_id, visits_after
HAVING count(*) >= 3
