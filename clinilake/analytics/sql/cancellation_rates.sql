WITH dated AS (
    SELECT facility_id, year(scheduled_on)::INT AS year, month(scheduled_on)::INT AS month,
           called_off, reason_name,
           count(reason_name) OVER (PARTITION BY facility_id, year, month, reason_name) AS given
    FROM booking b LEFT JOIN cancellation_reason r ON r.reason_id = b.reason_id AND called_off
    WHERE scheduled_on IS NOT NULL
)
SELECT facility_id, year, month, count(*) AS appointments,
       count(*) FILTER (called_off) AS cancellations,
       cancellations / appointments AS cancellation_rate,
       first(reason_name ORDER BY given DESC, reason_name) AS top_reason,
       max(given) AS top_reason_count
FROM dated
GROUP BY 1, 2, 3
