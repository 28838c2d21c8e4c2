SELECT * FROM appointment
