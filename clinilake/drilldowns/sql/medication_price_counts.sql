SELECT medication_id, count(*) AS items, count(price) AS priced_items
FROM prescription_item
GROUP BY ALL
