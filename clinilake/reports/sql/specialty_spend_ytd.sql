SELECT specialty_name, year_no AS year, month_no AS month, sum(price)::BIGINT AS spend,
       (sum(spend) OVER to_date)::BIGINT AS ytd_spend
FROM booking
JOIN prescription_item USING (prescription_id)
JOIN prescription USING (prescription_id)
JOIN calendar USING (date_id)
WHERE has_specialty
GROUP BY specialty_name, year_no, month_no
WINDOW to_date AS (PARTITION BY specialty_name, year_no ORDER BY month_no)
