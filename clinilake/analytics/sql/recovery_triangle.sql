WITH member AS (
    SELECT *, date_trunc('month', prescribed_on)::DATE AS cohort_month
    FROM prescription_total WHERE prescribed_on <= DATE '2024-12-31'
), grid AS (
    SELECT cohort_month, sum(cost)::BIGINT AS cost,
           unnest(range(1 + date_diff('month', cohort_month, DATE '2024-12-31')))::INT AS lag_months
    FROM member GROUP BY cohort_month
), received AS (
    SELECT cohort_month, greatest(date_diff('month', cohort_month, day), 0) AS lag_months,
           sum(amount) AS amounts
    FROM member JOIN payment USING (prescription_id) JOIN real_date USING (date_id)
    WHERE day <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT cohort_month, grid.lag_months, cost, coalesce(amounts, 0)::BIGINT AS paid,
       (sum(paid) OVER (PARTITION BY cohort_month ORDER BY lag_months))::BIGINT AS paid_to_date,
       paid_to_date / nullif(cost, 0) AS recovered_share
FROM grid LEFT JOIN received USING (cohort_month, lag_months)
