SELECT count(*) AS appointments, count(*) FILTER (came) AS attended,
       count(*) FILTER (missed) AS no_shows, count(*) FILTER (called_off) AS cancelled
FROM booking
