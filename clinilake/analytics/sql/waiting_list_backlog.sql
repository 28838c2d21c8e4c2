SELECT specialty_id, requested_on + waited::INT AS calendar_date, count(*) AS waiting,
       sum(waited) / count(*) AS mean_days_waited
FROM (
    SELECT specialty_id, requested_on, unnest(range(scheduled_on - requested_on)) AS waited
    FROM booking
    WHERE specialty_id IS NOT NULL AND NOT called_off
)
GROUP BY ALL
