SELECT facility_id, year(scheduled_on)::INT AS year, month(scheduled_on)::INT AS month,
       count(*) AS freed, count(*) FILTER (is_refilled) AS refilled,
       count(*) FILTER (is_used) AS used, refilled / freed AS refill_rate
FROM (
    SELECT *, bool_or(NOT called_off) OVER slot AS is_refilled, bool_or(came) OVER slot AS is_used
    FROM booking
    WHERE doctor_id IS NOT NULL AND scheduled_at IS NOT NULL
    WINDOW slot AS (PARTITION BY doctor_id, scheduled_at)
    QUALIFY appointment_id = min(appointment_id) FILTER (called_off) OVER slot
)
GROUP BY 1, 2, 3
