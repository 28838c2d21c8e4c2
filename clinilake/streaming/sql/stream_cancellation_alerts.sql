SELECT facility_id, first_day, first_day + 6 AS last_day, count(*) AS appointments,
       count(*) FILTER (called_off) AS cancellations,
       cancellations / appointments AS cancellation_rate
FROM (SELECT *, scheduled_on - unnest(range(7))::INT AS first_day FROM booking)
WHERE facility_id IS NOT NULL AND first_day IS NOT NULL
GROUP BY facility_id, first_day
HAVING appointments >= 10 AND 10 * cancellations >= 3 * appointments
