SELECT prescription_id, day AS prescribed_on
FROM prescription JOIN calendar USING (date_id) LEFT JOIN real_date USING (date_id)
