WITH own_bookings AS (
    SELECT facility.facility_id AS home, appointment.*
    FROM appointment LEFT JOIN facility ON facility.facility_id = appointment.facility_id
),
named AS (SELECT DISTINCT home, prescription_id FROM own_bookings),
own_items AS (SELECT * FROM named JOIN prescription_item USING (prescription_id)),
own_payments AS (SELECT * FROM named JOIN payment USING (prescription_id)),
own_prescriptions AS (SELECT * FROM named JOIN prescription USING (prescription_id)),
own_patients AS (SELECT home, patient.* FROM own_bookings JOIN patient USING (patient_id)),
own_practices AS (
    SELECT home, doctor_specialty.* FROM own_bookings JOIN doctor_specialty USING (doctor_specialty_id)
),
own_dates (home, date_id) AS (
    SELECT home, unnest([scheduled_date_id, attended_date_id, requested_date_id]) FROM own_bookings
    UNION SELECT home, date_id FROM own_payments
    UNION SELECT home, date_id FROM own_prescriptions
    UNION SELECT home, birth_date_id FROM own_patients
),
held (home, table_name, row_key) AS (
    SELECT facility_id, 'facility', facility_id FROM facility
    UNION SELECT home, 'appointment', appointment_id FROM own_bookings
    UNION SELECT home, 'prescription_item', item_id FROM own_items
    UNION SELECT home, 'payment', payment_id FROM own_payments
    UNION SELECT home, 'prescription', prescription_id FROM own_prescriptions
    UNION SELECT home, 'patient', patient_id FROM own_patients
    UNION SELECT home, 'doctor_specialty', doctor_specialty_id FROM own_practices
    UNION SELECT home, 'specialty', specialty_id FROM own_practices JOIN specialty USING (specialty_id)
    UNION SELECT home, 'medication', medication_id FROM own_items JOIN medication USING (medication_id)
    UNION SELECT home, 'calendar', date_id FROM own_dates JOIN calendar USING (date_id)
    UNION
    SELECT home, 'cancellation_reason', reason_id
    FROM own_bookings JOIN cancellation_reason USING (reason_id)
    UNION
    -- A null key for each table of each extract, so that the empty ones are listed too.
    SELECT facility_id,
           unnest(['appointment', 'calendar', 'cancellation_reason', 'doctor_specialty', 'facility',
                   'medication', 'patient', 'payment', 'prescription', 'prescription_item',
                   'specialty']),
           NULL
    FROM (SELECT facility_id FROM facility UNION ALL SELECT NULL)
)
SELECT home AS facility_id, table_name, count(row_key) AS row_count,
       min(row_key) AS min_key, max(row_key) AS max_key
FROM held
GROUP BY home, table_name
