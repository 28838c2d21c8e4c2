SELECT medication_id,
       (sign(sum(price)) * ((200 * abs(sum(price)) + count(price)) // nullif(2 * count(price), 0)))
           ::DOUBLE / 100 AS mean_price
FROM prescription_item
GROUP BY medication_id
