SELECT appointment_id, specialty_name FROM booking WHERE has_specialty
