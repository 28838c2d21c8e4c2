SELECT patient_id, year_no AS year, month_no AS month, sum(price)::BIGINT AS spend,
       (sum(spend) OVER to_date)::BIGINT AS ytd_spend,
       ytd_spend / count(spend) OVER to_date AS ytd_avg_spend
FROM booking
JOIN prescription_item USING (prescription_id)
JOIN prescription USING (prescription_id)
JOIN calendar USING (date_id)
WHERE has_coverage
GROUP BY patient_id, year_no, month_no
WINDOW to_date AS (PARTITION BY patient_id, year_no ORDER BY month_no)
