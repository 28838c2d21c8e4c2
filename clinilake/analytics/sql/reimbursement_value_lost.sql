SELECT later.month_start AS payment_month, coalesce(sum(amount), 0)::BIGINT AS reimbursed,
       coalesce(fsum(amount * (later.price_index / earlier.price_index)), 0) AS needed,
       needed - reimbursed AS value_lost
FROM payment
JOIN real_date USING (date_id)
JOIN prescription_total USING (prescription_id)
JOIN medication_price_index earlier ON earlier.month_start = date_trunc('month', prescribed_on)
JOIN medication_price_index later ON later.month_start = date_trunc('month', day)
GROUP BY 1
