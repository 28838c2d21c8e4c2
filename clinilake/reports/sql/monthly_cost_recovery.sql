WITH monthly AS (
    SELECT try(make_date(year_no, month_no, 1)) AS payment_month, sum(amount) AS repaid,
           sum(old_value) AS was, sum(new_value) AS now,
           sum(was) OVER () AS all_was, sum(now) OVER () AS all_now
    FROM (
        SELECT prescription_id, sum(price) AS old_value, sum(current_price) AS new_value
        FROM prescription_item JOIN medication USING (medication_id)
        WHERE prescription_id IN (SELECT prescription_id FROM prescription)
        GROUP BY ALL
    )
    LEFT JOIN (FROM payment LEFT JOIN calendar USING (date_id)) USING (prescription_id)
    GROUP BY year_no, month_no
)
SELECT payment_month, was::BIGINT AS historical_cost, now::BIGINT AS current_cost,
       repaid::BIGINT AS reimbursed, (was - now)::BIGINT AS cost_gap,
       (sign(cost_gap) * sign(was)
           * ((20000 * abs(was - now) + abs(was)) // nullif(2 * abs(was), 0))
       )::DOUBLE / 100 AS cost_gap_pct,
       all_was::BIGINT AS total_historical_cost, all_now::BIGINT AS total_current_cost,
       (all_was - all_now)::BIGINT AS total_gap,
       (sign(total_gap) * sign(all_was)
           * ((20000 * abs(all_was - all_now) + abs(all_was)) // nullif(2 * abs(all_was), 0))
       )::DOUBLE / 100 AS total_gap_pct
FROM monthly
