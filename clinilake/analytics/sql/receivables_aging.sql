WITH owed AS (
    SELECT facility_id, DATE '2024-12-31' - prescribed_on AS age,
           cost - paid + (
               SELECT coalesce(sum(amount), 0) FROM payment p JOIN real_date USING (date_id)
               WHERE p.prescription_id = t.prescription_id AND day > DATE '2024-12-31'
           ) AS due
    FROM prescription_total t JOIN booking USING (prescription_id)
    WHERE has_coverage
    QUALIFY appointment_id = min(appointment_id) OVER (PARTITION BY prescription_id)
)
SELECT facility_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '>365'
       END AS age_band,
       count(*) AS prescriptions, sum(due)::BIGINT AS balance, max(age)::INT AS oldest_days
FROM owed
WHERE age >= 0 AND due > 0
GROUP BY ALL
