WITH yearly AS (
    SELECT patient_id, year(prescribed_on)::INT AS year, sum(cost) AS spent
    FROM (SELECT DISTINCT patient_id, prescription_id FROM appointment)
    JOIN prescription_total USING (prescription_id)
    WHERE patient_id IS NOT NULL AND prescribed_on IS NOT NULL
    GROUP BY 1, 2
    HAVING spent > 0
), placed AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY year ORDER BY spent DESC, patient_id) - 1)
                  // count(*) OVER (PARTITION BY year) AS tenth
    FROM yearly
)
SELECT year, tenth::INT AS decile, count(*) AS patients, sum(spent)::BIGINT AS spend,
       min(spent)::BIGINT AS min_spend, spend / sum(spend) OVER (PARTITION BY year) AS spend_share
FROM placed
GROUP BY year, tenth
