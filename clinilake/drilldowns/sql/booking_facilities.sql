SELECT appointment_id, facility_name FROM appointment JOIN facility USING (facility_id)
