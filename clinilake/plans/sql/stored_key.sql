-- The key of every stored row.
SELECT 'calendar' AS table_name, date_id AS row_key FROM calendar
UNION ALL SELECT 'specialty', specialty_id FROM specialty
UNION ALL SELECT 'cancellation_reason', reason_id FROM cancellation_reason
UNION ALL SELECT 'medication', medication_id FROM medication
UNION ALL SELECT 'facility', facility_id FROM facility
UNION ALL SELECT 'doctor_specialty', doctor_specialty_id FROM doctor_specialty
UNION ALL SELECT 'patient', patient_id FROM patient
UNION ALL SELECT 'prescription', prescription_id FROM prescription
UNION ALL SELECT 'prescription_item', item_id FROM prescription_item
UNION ALL SELECT 'payment', payment_id FROM payment
UNION ALL SELECT 'appointment', appointment_id FROM appointment
