WITH considered AS (
    SELECT * FROM booking
    WHERE patient_id IS NOT NULL AND specialty_id IS NOT NULL AND scheduled_on IS NOT NULL
), visit AS (
    SELECT patient_id, specialty_id, scheduled_on, min(appointment_id) AS appointment_id
    FROM considered WHERE came GROUP BY ALL
)
SELECT m.appointment_id, m.patient_id, m.specialty_id, m.scheduled_on AS missed_on,
       v.appointment_id AS next_appointment_id,
       (v.scheduled_on - m.scheduled_on)::INT AS days_to_return
FROM considered m
ASOF LEFT JOIN visit v ON v.patient_id = m.patient_id AND v.specialty_id = m.specialty_id
                      AND m.scheduled_on < v.scheduled_on
WHERE m.missed
