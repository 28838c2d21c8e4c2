WITH RECURSIVE content AS (
    SELECT DISTINCT prescription_id, medication_id FROM prescription_item
    WHERE prescription_id IS NOT NULL AND medication_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT prescription_id) AS n FROM content
), member AS (
    SELECT *, count(*) OVER (PARTITION BY medication_id) / (SELECT n FROM baskets) AS share
    FROM content
), grown AS (
    SELECT prescription_id, [medication_id] AS ids, share AS chance FROM member
    UNION ALL
    SELECT prescription_id, list_append(ids, medication_id), chance * share
    FROM grown JOIN member USING (prescription_id)
    WHERE medication_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, medication_id)
            >= greatest(5, ((SELECT n FROM baskets) + 999) // 1000)
)
SELECT array_to_string(ids, ',') AS medication_ids, len(ids)::INT AS set_size,
       count(*) AS prescriptions, count(*) / (SELECT n FROM baskets) / min(chance) AS lift
FROM grown
WHERE len(ids) > 1
GROUP BY ids
