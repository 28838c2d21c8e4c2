SELECT *, (rank() OVER (PARTITION BY specialty_id, year ORDER BY visits_per_day DESC))::INT
          AS specialty_rank
FROM (
    SELECT doctor_id, specialty_id, year(scheduled_on)::INT AS year, count(*) AS visits,
           count(DISTINCT patient_id) AS patients, count(DISTINCT scheduled_on) AS days_worked,
           visits / days_worked AS visits_per_day
    FROM booking
    WHERE came AND doctor_id IS NOT NULL AND specialty_id IS NOT NULL AND scheduled_on IS NOT NULL
    GROUP BY 1, 2, 3
)
