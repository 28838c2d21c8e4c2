SELECT facility_name, count(*) AS attended
FROM booking JOIN facility USING (facility_id)
WHERE came
GROUP BY ALL
