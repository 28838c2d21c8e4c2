WITH decided AS (
    SELECT * FROM booking
    WHERE (came OR missed) AND facility_id IS NOT NULL AND scheduled_on IS NOT NULL
), active AS (
    SELECT facility_id,
           unnest(generate_series(min(scheduled_on), max(scheduled_on), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM decided
    GROUP BY facility_id
), counts_on AS (
    SELECT facility_id, came, missed, scheduled_on + unnest(range(28))::INT AS calendar_date
    FROM decided
)
SELECT facility_id, calendar_date, count(*) FILTER (came) AS attended,
       count(*) FILTER (missed) AS no_shows,
       no_shows / nullif(attended + no_shows, 0) AS no_show_rate
FROM active LEFT JOIN counts_on USING (facility_id, calendar_date)
GROUP BY 1, 2
