SELECT prescription_id, cost, paid, paid / nullif(cost, 0) AS recovery_rate FROM prescription_total
