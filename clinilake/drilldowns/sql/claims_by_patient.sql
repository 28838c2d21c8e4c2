SELECT patient_id, count(*) AS prescriptions, sum(cost)::BIGINT AS cost, sum(paid)::BIGINT AS paid
FROM (
    SELECT arg_min(patient_id, appointment_id) AS patient_id,
           (SELECT coalesce(sum(price), 0) FROM prescription_item i
            WHERE i.prescription_id = b.prescription_id) AS cost,
           (SELECT coalesce(sum(amount), 0) FROM payment p
            WHERE p.prescription_id = b.prescription_id) AS paid
    FROM booking b
    WHERE has_coverage AND prescription_id IS NOT NULL
    GROUP BY prescription_id
)
GROUP BY patient_id
