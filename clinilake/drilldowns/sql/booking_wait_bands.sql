SELECT appointment_id, (scheduled_on - requested_on)::INT AS wait_days,
       CASE WHEN wait_days < 0 THEN 'Error registro'
            WHEN wait_days BETWEEN 0 AND 7 THEN '0-7 días'
            WHEN wait_days BETWEEN 8 AND 14 THEN '8-14 días'
            WHEN wait_days BETWEEN 15 AND 30 THEN '15-30 días'
            ELSE '>30 días'
       END AS wait_band
FROM booking
WHERE wait_days IS NOT NULL
