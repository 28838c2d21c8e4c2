SELECT *, sum(spend) OVER to_date / count(spend) OVER to_date AS ytd_avg_spend
FROM (
    SELECT medication_id, year(prescribed_on)::INT AS year, month(prescribed_on)::INT AS month,
           sum(price)::BIGINT AS spend
    FROM prescription_item JOIN prescription_total USING (prescription_id)
    WHERE prescribed_on IS NOT NULL
    GROUP BY ALL
)
WINDOW to_date AS (PARTITION BY medication_id, year ORDER BY month)
