SELECT from_specialty_id, specialty_id AS to_specialty_id, count(*) AS transitions,
       count(DISTINCT patient_id) AS patients, sum(gap) / count(*) AS mean_gap_days,
       transitions / sum(transitions) OVER (PARTITION BY from_specialty_id) AS share
FROM (
    SELECT *, lag(specialty_id) OVER by_date AS from_specialty_id,
           scheduled_on - lag(scheduled_on) OVER by_date AS gap
    FROM booking
    WHERE came AND patient_id IS NOT NULL AND scheduled_on IS NOT NULL AND specialty_id IS NOT NULL
    WINDOW by_date AS (PARTITION BY patient_id ORDER BY scheduled_on, appointment_id)
)
WHERE from_specialty_id <> specialty_id AND gap <= 90
GROUP BY from_specialty_id, specialty_id
