SELECT specialty_name, fsum(cost_share) AS cost, fsum(paid_share) AS reimbursed,
       fsum(paid_share) / nullif(fsum(cost_share), 0) AS recovery_rate
FROM (
    SELECT specialty_name, cost / count(*) OVER sharers AS cost_share,
           paid / count(*) OVER sharers AS paid_share
    FROM prescription_total LEFT JOIN booking USING (prescription_id)
    WINDOW sharers AS (PARTITION BY prescription_id)
)
GROUP BY ALL
