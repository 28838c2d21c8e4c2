SELECT item_id, specialty_id, medication_id, price, count(*) AS times
FROM booking JOIN prescription_item USING (prescription_id)
WHERE specialty_id IS NOT NULL
GROUP BY ALL
