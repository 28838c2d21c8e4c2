SELECT specialty_name, has_coverage, no_shows,
       ((20000 * no_shows + whole) // (2 * whole))::DOUBLE / 100 AS pct_of_specialty
FROM (
    SELECT specialty_name, has_coverage, count(*) AS no_shows,
           sum(count(*)) OVER (PARTITION BY specialty_name) AS whole
    FROM booking
    WHERE missed AND has_specialty AND has_patient
    GROUP BY specialty_name, has_coverage
)
