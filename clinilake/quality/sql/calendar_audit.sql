WITH used AS (
    SELECT unnest([scheduled_date_id, attended_date_id, requested_date_id]) AS id FROM appointment
    UNION ALL SELECT date_id FROM prescription
    UNION ALL SELECT date_id FROM payment
    UNION ALL SELECT birth_date_id FROM patient
), checked AS (
    SELECT date_id, min(date_id) OVER (PARTITION BY day) AS lowest,
           CASE WHEN day_no IS NULL OR month_no IS NULL OR year_no IS NULL THEN 'incomplete'
                WHEN day IS NULL THEN 'impossible'
                WHEN lowest < date_id THEN 'repeated'
           END AS problem
    FROM calendar LEFT JOIN real_date USING (date_id)
)
SELECT date_id, problem, if(problem = 'repeated', lowest, NULL) AS first_date_id, count(id) AS uses
FROM checked LEFT JOIN used ON id = date_id
WHERE problem IS NOT NULL
GROUP BY ALL
