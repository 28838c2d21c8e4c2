SELECT isodow(scheduled_at - INTERVAL 3 HOUR)::INT AS weekday,
       hour(scheduled_at - INTERVAL 3 HOUR)::INT AS hour,
       count(*) FILTER (came) AS attended, count(*) FILTER (missed) AS no_shows,
       no_shows / count(*) AS no_show_rate
FROM booking
WHERE (came OR missed) AND scheduled_at IS NOT NULL
GROUP BY 1, 2
