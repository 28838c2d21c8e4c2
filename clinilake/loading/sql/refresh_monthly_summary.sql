SELECT facility_id, year(day)::INT AS year, month(day)::INT AS month, count(*) AS appointments,
       count(*) FILTER (status = 'Atendido') AS attended,
       count(*) FILTER (upper(status) = 'AUSENTE') AS no_shows,
       count(*) FILTER (status = 'Cancelado') AS cancelled
FROM merged_appointment JOIN real_date ON date_id = scheduled_date_id
GROUP BY ALL
