SELECT specialty_name, year, len(waits) AS appointments, list_sum(waits) / len(waits) AS mean_days,
       waits[(50 * appointments + 99) // 100] AS p50_days,
       waits[(90 * appointments + 99) // 100] AS p90_days,
       waits[(99 * appointments + 99) // 100] AS p99_days
FROM (
    SELECT specialty_name, year(scheduled_on)::INT AS year,
           list_sort(list((scheduled_on - requested_on)::INT)) AS waits
    FROM booking
    WHERE has_specialty AND scheduled_on >= requested_on
    GROUP BY ALL
)
