SELECT payment_id, prescription_id, amount, day AS paid_on,
       lag(payment_id) OVER by_date AS previous_payment_id,
       (day - lag(day) OVER by_date)::INT AS gap_days
FROM payment JOIN real_date USING (date_id)
WHERE prescription_id IS NOT NULL AND amount > 0
WINDOW by_date AS (PARTITION BY prescription_id, amount ORDER BY day, payment_id)
QUALIFY gap_days <= 7
