SELECT specialty_id, year, count(*) AS patients, sum(n)::BIGINT AS visits,
       avg(same_doctor / (n * (n - 1))) AS continuity
FROM (
    SELECT specialty_id, year, count(*) AS n, sum(others_with_doctor) AS same_doctor
    FROM (
        SELECT patient_id, specialty_id, year(scheduled_on)::INT AS year,
               count(*) OVER (PARTITION BY patient_id, specialty_id, year, doctor_id) - 1
                   AS others_with_doctor
        FROM booking
        WHERE came AND patient_id IS NOT NULL AND scheduled_on IS NOT NULL
          AND doctor_id IS NOT NULL AND specialty_id IS NOT NULL
    )
    GROUP BY patient_id, specialty_id, year
    HAVING n > 1
)
GROUP BY 1, 2
