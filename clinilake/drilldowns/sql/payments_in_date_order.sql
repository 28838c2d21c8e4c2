SELECT payment_id, prescription_id, amount
FROM payment LEFT JOIN real_date USING (date_id)
ORDER BY day NULLS LAST, payment_id
