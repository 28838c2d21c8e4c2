SELECT *, (sum(cancellations) OVER (PARTITION BY facility_id, year))::BIGINT AS year_total
FROM (
    SELECT facility_id, year(scheduled_on)::INT AS year, month(scheduled_on)::INT AS month,
           count(*) AS cancellations
    FROM booking WHERE called_off AND scheduled_on IS NOT NULL GROUP BY ALL
)
