-- levenshtein() counts bytes, so each pair's code points are first mapped to single bytes.
WITH person AS (
    SELECT patient_id, day, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name
    FROM patient JOIN real_date ON date_id = birth_date_id
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), pair AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, day AS born_on,
           a.name AS name_a, b.name AS name_b,
           array_to_string(list_sort(list_distinct(split(a.name || b.name, ''))), '') AS used,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM person a JOIN person b USING (day)
    WHERE a.patient_id < b.patient_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT patient_id_a, patient_id_b, born_on,
       levenshtein(translate(name_a, used, bytes), translate(name_b, used, bytes))::INT AS distance
FROM pair
WHERE distance <= 2
