SELECT facility_id, reason_name, cancellations,
       ((20000 * cancellations + whole) // (2 * whole))::DOUBLE / 100 AS pct_of_facility
FROM (
    SELECT facility_id, reason_name, count(*) AS cancellations,
           sum(count(*)) OVER (PARTITION BY facility_id) AS whole
    FROM booking JOIN cancellation_reason USING (reason_id)
    WHERE called_off
    GROUP BY facility_id, reason_name
)
