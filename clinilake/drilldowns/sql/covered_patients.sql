SELECT * FROM patient WHERE has_coverage
