WITH counted AS (
    SELECT specialty_name, date_trunc('month', scheduled_on)::DATE AS month_start, count(*) AS n
    FROM booking
    WHERE specialty_name IS NOT NULL AND scheduled_on IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT specialty_name, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM counted
    ))::DATE AS month_start
    FROM specialty
    WHERE specialty_name IS NOT NULL
)
SELECT specialty_name, month_start, coalesce(n, 0) AS demand,
       lag(demand, 1) OVER by_month AS previous_month,
       lag(demand, 12) OVER by_month AS previous_year,
       (demand - previous_year) / nullif(previous_year, 0) AS yearly_growth
FROM grid LEFT JOIN counted USING (specialty_name, month_start)
WINDOW by_month AS (PARTITION BY specialty_name ORDER BY month_start)
