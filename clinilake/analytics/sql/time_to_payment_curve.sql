WITH followed AS (
    SELECT year(prescribed_on)::INT AS year, first_paid IS NOT NULL AS is_paid,
           greatest(coalesce(first_paid, DATE '2024-12-31') - prescribed_on, 0)::INT
               AS duration_days,
           count(*) OVER (PARTITION BY year ORDER BY duration_days DESC) AS at_risk
    FROM prescription_total
    LEFT JOIN (
        SELECT prescription_id, min(day) AS first_paid FROM payment JOIN real_date USING (date_id)
        WHERE amount > 0 AND day <= DATE '2024-12-31' GROUP BY ALL
    ) USING (prescription_id)
    WHERE prescribed_on <= DATE '2024-12-31'
)
SELECT year, duration_days, at_risk, count(*) AS paid,
       product(1 - paid / at_risk) OVER (PARTITION BY year ORDER BY duration_days) AS unpaid_share
FROM followed
WHERE is_paid
GROUP BY year, duration_days, at_risk
