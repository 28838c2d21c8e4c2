SELECT appointment_id, patient_id, prescription_id, doctor_id, specialty_name, facility_name,
       reason_name, has_coverage, scheduled_on, (scheduled_on - requested_on)::INT AS wait_days,
       CASE WHEN came THEN 'attended' WHEN missed THEN 'no_show' WHEN called_off THEN 'cancelled'
            ELSE 'other'
       END AS outcome,
       (SELECT sum(price)::BIGINT FROM prescription_item i
        WHERE i.prescription_id = b.prescription_id) AS prescription_cost,
       (SELECT sum(amount)::BIGINT FROM payment p
        WHERE p.prescription_id = b.prescription_id) AS reimbursed
FROM booking b
LEFT JOIN facility USING (facility_id)
LEFT JOIN cancellation_reason USING (reason_id)
