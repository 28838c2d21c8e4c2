SELECT specialty_name, has_coverage, year(scheduled_on)::INT AS year,
       count(*) FILTER (came) AS attended, count(*) FILTER (missed) AS no_shows,
       no_shows / count(*) AS no_show_rate
FROM booking
WHERE came OR missed
GROUP BY 1, 2, 3
