SELECT specialty_name, items, spend::BIGINT AS spend,
       (sign(spend) * sign(whole) * ((200000 * abs(spend) + abs(whole)) // (2 * abs(whole))))
           ::DOUBLE / 1000 AS pct_of_spend
FROM (
    SELECT specialty_name, count(medication_id) AS items, sum(price) AS spend,
           nullif(sum(spend) OVER (), 0) AS whole
    FROM booking JOIN prescription_item USING (prescription_id)
    WHERE has_specialty
    GROUP BY specialty_name
)
