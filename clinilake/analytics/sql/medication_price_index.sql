WITH monthly AS (
    SELECT *, dense_rank() OVER (ORDER BY month_start) AS step
    FROM (
        SELECT medication_id, date_trunc('month', prescribed_on)::DATE AS month_start,
               count(*) AS quantity, sum(price) AS prices
        FROM prescription_item JOIN prescription_total USING (prescription_id)
        WHERE medication_id IS NOT NULL AND price > 0 AND prescribed_on IS NOT NULL
        GROUP BY ALL
    )
), linked AS (
    SELECT now.month_start, sum(now.prices)::BIGINT AS spend, count(earlier.step) AS matched,
           coalesce(sum(earlier.quantity * (now.prices / now.quantity)) / sum(earlier.prices), 1)
               AS factor
    FROM monthly now
    LEFT JOIN monthly earlier
        ON earlier.medication_id = now.medication_id AND earlier.step = now.step - 1
    GROUP BY ALL
)
SELECT month_start, spend, "matched",
       100 * product(factor) OVER (ORDER BY month_start) AS price_index,
       100 * spend / price_index AS real_spend
FROM linked
