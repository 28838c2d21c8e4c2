WITH visit AS (
    SELECT patient_id, scheduled_on,
           date_trunc('month', min(scheduled_on) OVER (PARTITION BY patient_id))::DATE
               AS cohort_month
    FROM booking
    WHERE came AND patient_id IS NOT NULL AND scheduled_on IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, scheduled_on)::INT AS months_since,
       count(DISTINCT patient_id) AS active_patients, cohort_size,
       active_patients / cohort_size AS retention
FROM visit
JOIN (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visit GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
