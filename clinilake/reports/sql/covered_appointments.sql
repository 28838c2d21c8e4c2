SELECT count(*) AS covered_appointments FROM booking WHERE has_coverage
