SELECT DISTINCT status, upper(status) AS upper_status FROM appointment
