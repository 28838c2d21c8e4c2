SELECT prescription_id, sum(price)::BIGINT AS cost
FROM prescription_item
WHERE prescription_id IS NOT NULL
GROUP BY ALL
