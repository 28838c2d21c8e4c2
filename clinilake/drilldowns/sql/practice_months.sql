SELECT doctor_specialty_id, unnest((SELECT list(DISTINCT month_no) FROM calendar)) AS month
FROM doctor_specialty
