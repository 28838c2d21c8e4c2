SELECT r.prescription_id, r.day AS prescribed_on, payment_id, amount,
       (p.day - r.day)::INT AS delay_days
FROM (FROM prescription JOIN real_date USING (date_id)) r
LEFT JOIN (FROM payment JOIN real_date USING (date_id)) p
    ON p.prescription_id = r.prescription_id AND p.day - r.day BETWEEN 0 AND 90
