SELECT appointment_id, (scheduled_on - requested_on)::INT AS wait_days
FROM booking
WHERE wait_days IS NOT NULL
