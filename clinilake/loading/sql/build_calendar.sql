SELECT day AS calendar_date,
       coalesce(
           lowest,
           (SELECT greatest(0, max(date_id)) FROM calendar)
               + count(*) FILTER (lowest IS NULL) OVER (ORDER BY day)
       ) AS date_id,
       day(day)::INT AS day_no, month(day)::INT AS month_no, year(day)::INT AS year_no,
       lowest IS NULL AS is_new
FROM (
    SELECT unnest(generate_series(DATE '1920-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE
           AS day
)
LEFT JOIN (SELECT day, min(date_id) AS lowest FROM real_date GROUP BY day) USING (day)
