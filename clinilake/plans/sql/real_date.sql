-- Calendar rows that form a Gregorian date in the years 1 to 9999.
SELECT date_id, try(make_date(year_no, month_no, day_no)) AS day
FROM calendar
WHERE year_no BETWEEN 1 AND 9999 AND day IS NOT NULL
