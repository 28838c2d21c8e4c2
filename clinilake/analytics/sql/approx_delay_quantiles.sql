SELECT month_start, len(delays) AS payments, delays[(50 * payments + 99) // 100] AS p50_days,
       delays[(90 * payments + 99) // 100] AS p90_days,
       delays[(99 * payments + 99) // 100] AS p99_days
FROM (
    SELECT date_trunc('month', day)::DATE AS month_start,
           list_sort(list((day - prescribed_on)::INT)) AS delays
    FROM payment JOIN real_date USING (date_id) JOIN prescription_total USING (prescription_id)
    WHERE prescribed_on IS NOT NULL
    GROUP BY ROLLUP (month_start)
    HAVING count(*) > 0
)
