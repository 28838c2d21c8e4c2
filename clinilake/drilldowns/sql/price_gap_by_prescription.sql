SELECT prescription_id, sum(price)::BIGINT AS historical_cost,
       sum(current_price)::BIGINT AS current_cost, historical_cost - current_cost AS cost_gap,
       (sign(cost_gap) * sign(historical_cost)
           * ((20000 * abs(cost_gap) + abs(historical_cost)) // nullif(2 * abs(historical_cost), 0))
       )::DOUBLE / 100 AS cost_gap_pct
FROM prescription_item
JOIN medication USING (medication_id)
JOIN prescription USING (prescription_id)
GROUP BY prescription_id
