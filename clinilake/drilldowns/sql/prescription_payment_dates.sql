SELECT prescription_id, payment_id, amount, day AS paid_on
FROM prescription
LEFT JOIN payment USING (prescription_id)
LEFT JOIN real_date ON real_date.date_id = payment.date_id
