SELECT facility_id, year(scheduled_on)::INT AS year, month(scheduled_on)::INT AS month,
       count(*) AS visits, sum(delay) / count(*) / 60 AS mean_delay_minutes,
       count(*) FILTER (delay > 1800) AS late_visits, count(*) FILTER (delay < 0) AS early_visits
FROM (SELECT *, date_diff('second', scheduled_at, attended_at) AS delay FROM booking)
WHERE came AND delay IS NOT NULL
GROUP BY ALL
