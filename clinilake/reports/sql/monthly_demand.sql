WITH counted AS (
    SELECT month_no, specialty_name, count(*) AS bookings
    FROM booking JOIN calendar ON date_id = scheduled_date_id
    GROUP BY ALL
), grid AS (
    SELECT specialty_name, unnest((SELECT list(DISTINCT month_no) FROM calendar)) AS month_no
    FROM (SELECT DISTINCT specialty_name FROM specialty)
)
SELECT month_no AS month, specialty_name, coalesce(bookings, 0) AS demand,
       lag(demand) OVER (PARTITION BY specialty_name ORDER BY month_no) AS previous_demand
FROM grid LEFT JOIN counted USING (month_no, specialty_name)
