SELECT date_trunc('month', prescribed_on)::DATE AS month_start, count(*) AS prescriptions,
       sum(t.cost)::BIGINT AS cost, sum(paid)::BIGINT AS reimbursed,
       sum(paid) / nullif(sum(t.cost), 0) AS recovery_rate,
       count(*) FILTER (t.cost > 0 AND paid <= 0) AS unpaid,
       count(*) FILTER (t.cost > 0 AND paid > 0 AND paid < t.cost) AS underpaid,
       count(*) FILTER (t.cost > 0 AND paid >= t.cost) AS settled
FROM prescription_total t
GROUP BY 1
