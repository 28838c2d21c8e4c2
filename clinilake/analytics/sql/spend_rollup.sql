SELECT CASE grouping(year, quarter, month, medication_id)
            WHEN 0 THEN 'medication' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year'
            ELSE 'total'
       END AS grain,
       year, quarter, month, medication_id, count(*) AS items, sum(price)::BIGINT AS spend,
       sum(current_price)::BIGINT AS current_value
FROM (
    SELECT *, year(prescribed_on)::INT AS year, quarter(prescribed_on)::INT AS quarter,
           month(prescribed_on)::INT AS month
    FROM prescription_item
    JOIN prescription_total USING (prescription_id)
    LEFT JOIN medication USING (medication_id)
    WHERE prescribed_on IS NOT NULL
)
GROUP BY ROLLUP (year, quarter, month, medication_id)
HAVING count(*) > 0
