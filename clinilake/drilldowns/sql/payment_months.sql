SELECT payment_id, try(make_date(year_no, month_no, 1)) AS payment_month
FROM payment LEFT JOIN calendar USING (date_id)
