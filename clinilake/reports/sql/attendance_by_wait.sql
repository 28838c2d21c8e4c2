SELECT CASE WHEN wait < 0 THEN 'Error registro'
            WHEN wait BETWEEN 0 AND 7 THEN '0-7 días'
            WHEN wait BETWEEN 8 AND 14 THEN '8-14 días'
            WHEN wait BETWEEN 15 AND 30 THEN '15-30 días'
            ELSE '>30 días'
       END AS wait_band,
       count(*) AS appointments,
       count(*) FILTER (came) AS attended,
       ((20000 * attended + appointments) // (2 * appointments))::DOUBLE / 100 AS attendance_pct
FROM (SELECT *, scheduled_on - requested_on AS wait FROM booking)
WHERE requested_date_id IN (SELECT date_id FROM calendar)
  AND scheduled_date_id IN (SELECT date_id FROM calendar)
GROUP BY wait_band
