SELECT year(prescribed_on)::INT AS year, month(prescribed_on)::INT AS month,
       count(DISTINCT prescription_id) AS prescriptions, sum(price)::BIGINT AS cost
FROM prescription_item JOIN prescription_total USING (prescription_id)
WHERE prescribed_on IS NOT NULL
GROUP BY 1, 2
