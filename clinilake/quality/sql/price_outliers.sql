SELECT item_id, medication_id, year(prescribed_on)::INT AS year, price,
       quantile_disc(price, 0.5) OVER peers AS median_price,
       CASE WHEN price > 3 * median_price::BIGINT THEN 'high'
            WHEN 3 * price::BIGINT < median_price THEN 'low'
       END AS direction
FROM prescription_item JOIN prescription_total USING (prescription_id)
WHERE medication_id IS NOT NULL AND price > 0 AND prescribed_on IS NOT NULL
WINDOW peers AS (PARTITION BY medication_id, year(prescribed_on))
QUALIFY count(*) OVER peers >= 5 AND direction IS NOT NULL
