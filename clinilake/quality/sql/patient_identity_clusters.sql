-- levenshtein() counts bytes, so each pair's code points are first mapped to single bytes.
WITH RECURSIVE person AS (
    SELECT patient_id, day, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name,
           patient_id::HUGEINT - (patient_id % 10 + 10) % 10 AS stem
    FROM patient LEFT JOIN real_date ON date_id = birth_date_id
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), pair AS (
    SELECT a.patient_id AS one, b.patient_id AS other, a.name AS name_a, b.name AS name_b,
           array_to_string(list_sort(list_distinct(split(a.name || b.name, ''))), '') AS used,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM person a JOIN person b USING (day)
    WHERE a.patient_id <> b.patient_id AND abs(length(a.name) - length(b.name)) <= 1
), link AS MATERIALIZED (
    SELECT one, other FROM pair
    WHERE levenshtein(translate(name_a, used, bytes), translate(name_b, used, bytes)) <= 1
    UNION
    SELECT a.patient_id, b.patient_id FROM person a JOIN person b USING (name, stem)
), reached (patient_id, one) AS (
    SELECT patient_id, patient_id FROM patient
    UNION
    SELECT patient_id, other FROM reached JOIN link USING (one)
)
SELECT patient_id, min(one) AS person_id, count(*) AS records FROM reached GROUP BY patient_id
