SELECT specialty_name,
       (row_number() OVER (PARTITION BY specialty_name ORDER BY sum(price) DESC, medication_id))
           ::INT AS position,
       medication_id, medication_name, count(*) AS items, sum(price)::BIGINT AS spend
FROM (SELECT DISTINCT specialty_name, prescription_id FROM booking WHERE has_specialty)
JOIN prescription_item USING (prescription_id)
JOIN medication USING (medication_id)
WHERE price IS NOT NULL
GROUP BY specialty_name, medication_id, medication_name
QUALIFY position <= 10
