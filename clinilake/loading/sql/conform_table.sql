SELECT * EXCLUDE (changed_at) FROM appointment_line
