SELECT appointment_id, requested_on, scheduled_on
FROM booking
WHERE requested_on IS NOT NULL AND scheduled_on IS NOT NULL
