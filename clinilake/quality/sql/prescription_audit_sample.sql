SELECT prescription_id, date_trunc('month', prescribed_on)::DATE AS month_start,
       count(*) OVER (PARTITION BY month_start) AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight, cost
FROM prescription_total
QUALIFY 20 >= row_number() OVER (
    PARTITION BY month_start ORDER BY sha256('audit:' || prescription_id))
