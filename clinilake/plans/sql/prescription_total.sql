-- Every prescription with its real date, its cost and what was paid for it.
SELECT r.prescription_id, d.day AS prescribed_on,
       (SELECT coalesce(sum(price), 0) FROM prescription_item i
        WHERE i.prescription_id = r.prescription_id)::BIGINT AS cost,
       (SELECT coalesce(sum(amount), 0) FROM payment p
        WHERE p.prescription_id = r.prescription_id)::BIGINT AS paid
FROM prescription r
LEFT JOIN real_date d USING (date_id)
