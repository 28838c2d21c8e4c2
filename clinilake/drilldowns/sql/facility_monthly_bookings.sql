SELECT *, lag(appointments) OVER (PARTITION BY facility_id ORDER BY year, month)
          AS previous_appointments
FROM (
    SELECT facility_id, year(scheduled_on)::INT AS year, month(scheduled_on)::INT AS month,
           count(*) AS appointments
    FROM booking WHERE scheduled_on IS NOT NULL GROUP BY ALL
)
