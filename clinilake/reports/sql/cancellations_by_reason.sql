SELECT reason_name, cancellations,
       ((20000 * cancellations + whole) // (2 * whole))::DOUBLE / 100 AS pct_of_cancellations
FROM (
    SELECT reason_name, count(*) AS cancellations, sum(count(*)) OVER () AS whole
    FROM booking JOIN cancellation_reason USING (reason_id)
    WHERE called_off
    GROUP BY reason_name
)
