SELECT prescription_id, payment_id, payment.date_id, amount
FROM prescription LEFT JOIN payment USING (prescription_id)
