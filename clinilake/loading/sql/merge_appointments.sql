SELECT * FROM merged_appointment
