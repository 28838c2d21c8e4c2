SELECT doctor_specialty_id, month_no AS month, count(appointment_id) AS demand
FROM (
    SELECT doctor_specialty_id, unnest((SELECT list(DISTINCT month_no) FROM calendar)) AS month_no
    FROM doctor_specialty
)
LEFT JOIN (FROM appointment JOIN calendar ON date_id = scheduled_date_id)
    USING (doctor_specialty_id, month_no)
GROUP BY ALL
