SELECT prescription_id, cost, amount AS reimbursed, written.day AS prescribed_on,
       received.day AS paid_on, (paid_on - prescribed_on)::INT AS delay_days
FROM (SELECT prescription_id, sum(price)::BIGINT AS cost FROM prescription_item GROUP BY ALL)
JOIN prescription r USING (prescription_id)
LEFT JOIN payment p USING (prescription_id)
LEFT JOIN real_date written ON written.date_id = r.date_id
LEFT JOIN real_date received ON received.date_id = p.date_id
WHERE r.date_id IN (SELECT date_id FROM calendar)
