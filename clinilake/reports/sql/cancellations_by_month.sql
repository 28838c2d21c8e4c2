SELECT month_no AS month, year_no AS year, cancellations,
       ((20000 * cancellations + whole) // (2 * whole))::DOUBLE / 100 AS pct_of_cancellations,
       (sum(cancellations) OVER (PARTITION BY year_no))::BIGINT AS year_total
FROM (
    SELECT year_no, month_no, count(*) AS cancellations, sum(count(*)) OVER () AS whole
    FROM booking JOIN calendar ON date_id = scheduled_date_id
    WHERE called_off
    GROUP BY year_no, month_no
)
