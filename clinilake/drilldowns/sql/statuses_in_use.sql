SELECT DISTINCT status FROM appointment
