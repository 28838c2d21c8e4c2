SELECT * FROM appointment WHERE prescription_id IS NOT NULL
